-- Absolute price change over p bars.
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
SELECT symbol, date,
       close_price - lag(close_price, 1) OVER s AS momentum_1,
       close_price - lag(close_price, 3) OVER s AS momentum_3,
       close_price - lag(close_price, 5) OVER s AS momentum_5,
       close_price - lag(close_price, 10) OVER s AS momentum_10,
       close_price - lag(close_price, 20) OVER s AS momentum_20,
       close_price - lag(close_price, 50) OVER s AS momentum_50
FROM universe
WINDOW s AS (PARTITION BY symbol ORDER BY date)
