-- Out-of-sample bucket curves, trimmed.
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
kept AS (SELECT symbol, day AS date, close_price, buy_prob_ml_short, buy_prob_ml_long FROM first_rows WHERE symbol <> 'MKT0' AND day >= DATE '2024-01-01'),
q AS (SELECT quantile_cont(buy_prob_ml_short, 0.2) FILTER (WHERE NOT isnan(buy_prob_ml_short)) AS lo_s,
             quantile_cont(buy_prob_ml_short, 0.8) FILTER (WHERE NOT isnan(buy_prob_ml_short)) AS hi_s,
             quantile_cont(buy_prob_ml_long, 0.2) FILTER (WHERE NOT isnan(buy_prob_ml_long)) AS lo_l,
             quantile_cont(buy_prob_ml_long, 0.8) FILTER (WHERE NOT isnan(buy_prob_ml_long)) AS hi_l FROM kept),
numbered AS (
  SELECT k.*, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i, count(*) OVER (PARTITION BY symbol) AS m,
         CASE WHEN buy_prob_ml_short >= hi_s THEN 'buy' WHEN buy_prob_ml_short <= lo_s THEN 'sell' ELSE 'hold' END AS b_short,
         CASE WHEN buy_prob_ml_long >= hi_l THEN 'buy' WHEN buy_prob_ml_long <= lo_l THEN 'sell' ELSE 'hold' END AS b_long
  FROM kept k, q),
f AS (SELECT h.horizon, CASE h.horizon WHEN 'short' THEN a.b_short ELSE a.b_long END AS bucket, d.days,
             CASE WHEN a.close_price <> 0 THEN b.close_price / a.close_price - 1 END AS forward_return
      FROM numbered a JOIN (VALUES ('short', 10), ('long', 150)) h(horizon, hd) ON a.i <= a.m - h.hd
      JOIN range(1, 151) d(days) ON d.days <= h.hd
      JOIN numbered b ON b.symbol = a.symbol AND b.i = a.i + d.days),
report AS (SELECT horizon, bucket, days, avg(forward_return) AS avg_return, count(*) FILTER (WHERE forward_return > 0) / count(forward_return) AS win_rate, count(forward_return) AS count FROM f WHERE forward_return IS NOT NULL GROUP BY horizon, bucket, days)
SELECT * FROM report
