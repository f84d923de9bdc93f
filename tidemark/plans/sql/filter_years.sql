-- Universe bars from 2024 on, and of 2023 only.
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
SELECT 'from' AS mode, symbol, date, close_price FROM universe WHERE date >= DATE '2024-01-01'
UNION ALL
SELECT 'only', symbol, date, close_price FROM universe WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
