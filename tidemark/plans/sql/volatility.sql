-- Sample standard deviation of the last p closes.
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
       CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS volatility_3,
       CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS volatility_5,
       CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS volatility_10,
       CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS volatility_20,
       CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS volatility_50,
       CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) = 100 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) END AS volatility_100
FROM universe
