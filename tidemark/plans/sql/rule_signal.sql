-- Trend-and-volume score and buy signal.
WITH first_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(date AS DATE) AS day,
           row_number() OVER (PARTITION BY symbol, CAST(date AS DATE) ORDER BY id) AS rn
    FROM stock_data)
  WHERE rn = 1
),
bars AS (
  SELECT symbol, day AS date, open_price, close_price, high_price, low_price, volume FROM first_rows
),
universe AS (SELECT * FROM bars WHERE symbol <> 'MKT0'),
rule AS (SELECT symbol, date, close_price, volume, coalesce((CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END) > (CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END), false) AS uptrend, coalesce(volume > (CASE WHEN count(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END), false) AS volume_confirm FROM universe)
SELECT symbol, date, CAST(uptrend AS INT) + CAST(volume_confirm AS INT) AS score,
       CAST(uptrend AS INT) + CAST(volume_confirm AS INT) >= 2 AS buy_signal
FROM rule
