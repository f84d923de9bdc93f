-- The holding period with the greatest excess return in 2024 per horizon and bucket, and its return since.
WITH first_rows AS (
  SELECT symbol, CAST(date AS DATE) AS date, close_price, buy_prob_ml_short, buy_prob_ml_medium, buy_prob_ml_long
  FROM stock_data WHERE symbol <> 'MKT0'
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(date AS DATE) ORDER BY id) = 1
),
scored AS (
  SELECT h.horizon, h.most, date >= DATE '2025-01-01' AS later, symbol, date, close_price,
         CASE h.horizon WHEN 'short' THEN buy_prob_ml_short WHEN 'medium' THEN buy_prob_ml_medium ELSE buy_prob_ml_long END AS p
  FROM first_rows, (VALUES ('short', 10), ('medium', 100), ('long', 150)) h(horizon, most)
  WHERE date >= DATE '2024-01-01'
),
q AS (SELECT horizon, later, quantile_cont(p, 0.2) AS lo, quantile_cont(p, 0.8) AS hi FROM scored WHERE NOT isnan(p) GROUP BY ALL),
numbered AS (
  SELECT s.*, CASE WHEN p >= hi THEN 'buy' WHEN p <= lo THEN 'sell' ELSE 'hold' END AS bucket,
         row_number() OVER (PARTITION BY horizon, later, symbol ORDER BY date) AS i
  FROM scored s LEFT JOIN q USING (horizon, later)
),
returns AS (
  SELECT a.horizon, a.later, a.bucket, b.i - a.i AS days, b.close_price / a.close_price - 1 AS r
  FROM numbered a JOIN numbered b ON b.horizon = a.horizon AND b.later = a.later AND b.symbol = a.symbol AND b.i > a.i AND b.i <= a.i + a.most
  WHERE a.close_price <> 0 AND b.close_price IS NOT NULL
),
pool AS (SELECT horizon, later, days, avg(r) AS mean FROM returns GROUP BY ALL),
curves AS (SELECT horizon, later, bucket, days, avg(r) AS avg_return, avg(r) - any_value(mean) AS excess FROM returns JOIN pool USING (horizon, later, days) GROUP BY ALL),
best AS (
  SELECT * FROM (SELECT *, max(excess) OVER (PARTITION BY horizon, bucket) AS greatest FROM curves WHERE NOT later)
  WHERE excess >= greatest - 1e-12 QUALIFY row_number() OVER (PARTITION BY horizon, bucket ORDER BY days) = 1
)
SELECT b.horizon, b.bucket, CAST(b.days AS INT) AS best_days, b.avg_return, b.excess, l.avg_return AS later_avg_return, l.excess AS later_excess
FROM best b LEFT JOIN (SELECT * FROM curves WHERE later) l ON l.horizon = b.horizon AND l.bucket = b.bucket AND l.days = b.days
