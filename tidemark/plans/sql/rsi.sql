-- RSI from plain means of gains and losses.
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
ch AS (SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS d FROM universe),
g AS (SELECT *, CASE WHEN d > 0 THEN d ELSE 0.0 END AS gain, CASE WHEN d < 0 THEN -d ELSE 0.0 END AS loss FROM ch)
SELECT symbol, date,
       CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN CASE WHEN avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) > 0 THEN 100 - 100 / (1 + avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) WHEN avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) > 0 THEN 100.0 END END AS rsi_3,
       CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN CASE WHEN avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) > 0 THEN 100 - 100 / (1 + avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) WHEN avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) > 0 THEN 100.0 END END AS rsi_7,
       CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN CASE WHEN avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) > 0 THEN 100 - 100 / (1 + avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) / avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) WHEN avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) > 0 THEN 100.0 END END AS rsi_14,
       CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) = 28 THEN CASE WHEN avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) > 0 THEN 100 - 100 / (1 + avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) / avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)) WHEN avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) > 0 THEN 100.0 END END AS rsi_28
FROM g
