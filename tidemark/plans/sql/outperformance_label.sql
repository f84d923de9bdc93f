-- 1 when the stock beats the benchmark over the horizon.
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
)
SELECT symbol, date, CAST(coalesce(forward_return_5 > spy_return_5, false) AS INT) AS label_short, CAST(coalesce(forward_return_20 > spy_return_20, false) AS INT) AS label_medium, CAST(coalesce(forward_return_60 > spy_return_60, false) AS INT) AS label_long
FROM rets
