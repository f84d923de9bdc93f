-- Per horizon and month: bars with a stored probability, their mean, and the share flagged buy.
WITH first_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(date AS DATE) AS day,
           row_number() OVER (PARTITION BY symbol, CAST(date AS DATE) ORDER BY id) AS rn
    FROM stock_data)
  WHERE rn = 1
),
universe AS (SELECT * FROM first_rows WHERE symbol <> 'MKT0'),
scores AS (
  SELECT 'short' AS horizon, day, buy_prob_ml_short AS p, buy_ml_short AS buy FROM universe
  UNION ALL
  SELECT 'medium', day, buy_prob_ml_medium, buy_ml_medium FROM universe
  UNION ALL
  SELECT 'long', day, buy_prob_ml_long, buy_ml_long FROM universe
)
SELECT horizon,
       CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) AS n_scored,
       avg(p) AS avg_prob,
       count(*) FILTER (WHERE buy) / count(*) AS buy_share
FROM scores
WHERE p IS NOT NULL AND NOT isnan(p)
GROUP BY horizon, month
