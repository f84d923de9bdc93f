-- Return to the close h bars later.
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
universe AS (SELECT * FROM bars WHERE symbol <> 'MKT0')
SELECT symbol, date, CASE WHEN close_price <> 0 THEN lead(close_price, 5) OVER s / close_price - 1 END AS forward_return_5, CASE WHEN close_price <> 0 THEN lead(close_price, 20) OVER s / close_price - 1 END AS forward_return_20, CASE WHEN close_price <> 0 THEN lead(close_price, 60) OVER s / close_price - 1 END AS forward_return_60
FROM universe
WINDOW s AS (PARTITION BY symbol ORDER BY date)
