-- Buckets by exact quantiles of the long probability.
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
probs AS (SELECT symbol, day AS date, close_price, buy_prob_ml_long AS p FROM first_rows WHERE symbol <> 'MKT0'),
q AS (SELECT quantile_cont(p, 0.2) AS lo, quantile_cont(p, 0.8) AS hi FROM probs WHERE NOT isnan(p))
SELECT symbol, date, CASE WHEN p >= hi THEN 'buy' WHEN p <= lo THEN 'sell' ELSE 'hold' END AS bucket FROM probs, q
