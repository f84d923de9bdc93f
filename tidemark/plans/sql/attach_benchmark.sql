-- Universe bars with the benchmark close of the day.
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
)
SELECT symbol, date, close_price, spy_close FROM att
