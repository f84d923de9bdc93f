-- Buckets by fixed thresholds.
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
SELECT symbol, day AS date, CASE WHEN buy_prob_ml_long >= 0.75 THEN 'buy' WHEN buy_prob_ml_long < 0.2 THEN 'sell' ELSE 'hold' END AS bucket FROM first_rows WHERE symbol <> 'MKT0'
