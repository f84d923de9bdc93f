-- Rule-signal returns against the benchmark.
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
att AS (
  SELECT u.symbol, u.date, u.close_price, u.volume, b.close_price AS spy_close
  FROM universe u LEFT JOIN (SELECT date, close_price FROM bars WHERE symbol = 'MKT0') b ON u.date = b.date
),
rets AS (
  SELECT *, CASE WHEN close_price <> 0 THEN lead(close_price, 5) OVER s / close_price - 1 END AS forward_return_5, CASE WHEN close_price <> 0 THEN lead(close_price, 20) OVER s / close_price - 1 END AS forward_return_20, CASE WHEN close_price <> 0 THEN lead(close_price, 60) OVER s / close_price - 1 END AS forward_return_60,
         CASE WHEN spy_close <> 0 THEN lead(spy_close, 5) OVER s / spy_close - 1 END AS spy_return_5, CASE WHEN spy_close <> 0 THEN lead(spy_close, 20) OVER s / spy_close - 1 END AS spy_return_20, CASE WHEN spy_close <> 0 THEN lead(spy_close, 60) OVER s / spy_close - 1 END AS spy_return_60
  FROM att WINDOW s AS (PARTITION BY symbol ORDER BY date)
),
rule AS (
  SELECT r.*, CAST(coalesce(u.sma_10 > u.sma_20, false) AS INT) + CAST(u.vc AS INT) >= 2 AS buy_signal
  FROM rets r JOIN (
    SELECT symbol, date,
           CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS sma_10, CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20, coalesce(volume > (CASE WHEN count(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END), false) AS vc
    FROM universe) u USING (symbol, date)
)
SELECT 'short' AS horizon, count(*) FILTER (WHERE buy_signal AND forward_return_5 IS NOT NULL) AS n_signals, avg(forward_return_5) FILTER (WHERE buy_signal) AS avg_signal_return, avg(spy_return_5) AS avg_spy_return FROM rule
UNION ALL
SELECT 'medium' AS horizon, count(*) FILTER (WHERE buy_signal AND forward_return_20 IS NOT NULL) AS n_signals, avg(forward_return_20) FILTER (WHERE buy_signal) AS avg_signal_return, avg(spy_return_20) AS avg_spy_return FROM rule
UNION ALL
SELECT 'long' AS horizon, count(*) FILTER (WHERE buy_signal AND forward_return_60 IS NOT NULL) AS n_signals, avg(forward_return_60) FILTER (WHERE buy_signal) AS avg_signal_return, avg(spy_return_60) AS avg_spy_return FROM rule
