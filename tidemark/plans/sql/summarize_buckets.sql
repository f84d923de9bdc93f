-- Curves per bucket over all dates.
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
q AS (SELECT quantile_cont(p, 0.2) AS lo, quantile_cont(p, 0.8) AS hi FROM probs WHERE NOT isnan(p)),
numbered AS (SELECT *, CASE WHEN p >= hi THEN 'buy' WHEN p <= lo THEN 'sell' ELSE 'hold' END AS bucket, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i FROM probs, q),
f AS (SELECT a.bucket, d.days, CASE WHEN a.close_price <> 0 THEN b.close_price / a.close_price - 1 END AS forward_return
      FROM numbered a JOIN range(1, 151) d(days) ON true JOIN numbered b ON b.symbol = a.symbol AND b.i = a.i + d.days)
SELECT bucket, days, avg(forward_return) AS avg_return, count(*) FILTER (WHERE forward_return > 0) / count(forward_return) AS win_rate, count(forward_return) AS count FROM f WHERE forward_return IS NOT NULL GROUP BY bucket, days
