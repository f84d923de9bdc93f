-- Bucket curves over all returns known by the end of each month.
WITH first_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(date AS DATE) AS day,
           row_number() OVER (PARTITION BY symbol, CAST(date AS DATE) ORDER BY id) AS rn
    FROM stock_data)
  WHERE rn = 1
),
bars AS (
  SELECT symbol, day AS date, close_price, buy_prob_ml_short, buy_prob_ml_long, row_number() OVER (PARTITION BY symbol ORDER BY day) AS n
  FROM first_rows WHERE symbol <> 'MKT0' AND day >= DATE '2024-01-01'
),
months AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month FROM bars),
scored AS (
  SELECT 'short' AS horizon, 10 AS most, buy_prob_ml_short AS p, * FROM bars
  UNION ALL
  SELECT 'long' AS horizon, 150 AS most, buy_prob_ml_long AS p, * FROM bars
),
rets AS (
  SELECT a.horizon, CASE WHEN a.p >= 0.75 THEN 'buy' WHEN a.p < 0.2 THEN 'sell' ELSE 'hold' END AS bucket,
         CAST(b.n - a.n AS INT) AS days, CAST(date_trunc('month', b.date) AS DATE) AS known, b.close_price / a.close_price - 1 AS r
  FROM scored a JOIN bars b ON a.symbol = b.symbol AND b.n > a.n AND b.n <= a.n + a.most
  WHERE a.close_price <> 0 AND b.close_price IS NOT NULL
),
sums AS (SELECT horizon, bucket, days, known, sum(r) AS total, count(*) FILTER (r > 0) AS wins, count(*) AS n FROM rets GROUP BY ALL)
SELECT horizon, month, bucket, days, sum(total) / sum(n) AS avg_return, sum(wins) / sum(n) AS win_rate, CAST(sum(n) AS BIGINT) AS count
FROM sums JOIN months ON known <= month GROUP BY horizon, month, bucket, days
