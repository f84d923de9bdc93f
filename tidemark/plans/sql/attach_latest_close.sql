-- The latest day's rows with each symbol's latest known close.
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
latest AS (SELECT symbol, arg_max(close_price, date) FILTER (WHERE close_price IS NOT NULL) AS latest_close FROM universe GROUP BY symbol)
SELECT f.symbol, f.day AS date, f.close_price, l.latest_close
FROM first_rows f LEFT JOIN latest l ON f.symbol = l.symbol
WHERE f.symbol <> 'MKT0' AND f.day = (SELECT max(day) FROM first_rows WHERE symbol <> 'MKT0')
