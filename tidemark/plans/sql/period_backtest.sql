-- Bucket and benchmark curves over all history and 2023.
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
pb AS (
  SELECT 'all' AS period, symbol, day AS date, close_price, buy_prob_ml_short AS p_short, buy_prob_ml_medium AS p_medium, buy_prob_ml_long AS p_long
  FROM first_rows WHERE symbol <> 'MKT0'
  UNION ALL
  SELECT '2023', symbol, day, close_price, buy_prob_ml_short, buy_prob_ml_medium, buy_prob_ml_long
  FROM first_rows WHERE symbol <> 'MKT0' AND year(day) = 2023),
lp AS (SELECT period, h.horizon, CASE h.horizon WHEN 'short' THEN p_short WHEN 'medium' THEN p_medium ELSE p_long END AS p
       FROM pb JOIN (VALUES ('short'), ('medium'), ('long')) h(horizon) ON true),
q AS (SELECT period, horizon, quantile_cont(p, 0.2) FILTER (WHERE NOT isnan(p)) AS lo, quantile_cont(p, 0.8) FILTER (WHERE NOT isnan(p)) AS hi
      FROM lp GROUP BY period, horizon),
numbered AS (SELECT *, row_number() OVER (PARTITION BY period, symbol ORDER BY date) AS i FROM pb),
f AS (SELECT a.period, h.horizon, d.days,
             CASE WHEN p >= q.hi THEN 'buy' WHEN p <= q.lo THEN 'sell' ELSE 'hold' END AS series,
             CASE WHEN a.close_price <> 0 THEN b.close_price / a.close_price - 1 END AS forward_return
      FROM numbered a JOIN (VALUES ('short', 10), ('medium', 100), ('long', 150)) h(horizon, hd) ON true
      CROSS JOIN LATERAL (SELECT CASE h.horizon WHEN 'short' THEN a.p_short WHEN 'medium' THEN a.p_medium ELSE a.p_long END AS p) pp
      LEFT JOIN q ON q.period = a.period AND q.horizon = h.horizon
      JOIN range(1, 151) d(days) ON d.days <= h.hd
      JOIN numbered b ON b.period = a.period AND b.symbol = a.symbol AND b.i = a.i + d.days),
bench AS (
  SELECT 'all' AS period, date, close_price FROM bars WHERE symbol = 'MKT0'
  UNION ALL SELECT '2023', date, close_price FROM bars WHERE symbol = 'MKT0' AND year(date) = 2023),
bn AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY date) AS i, count(*) OVER (PARTITION BY period) AS n FROM bench),
bf AS (SELECT a.period, d.days, a.n, CASE WHEN a.close_price <> 0 THEN b.close_price / a.close_price - 1 END AS r
       FROM bn a JOIN range(1, 151) d(days) ON true JOIN bn b ON b.period = a.period AND b.i = a.i + d.days),
periods AS (SELECT period, max(n) AS n FROM bn GROUP BY period)
SELECT horizon, period, series, days, avg(forward_return) AS avg_return, count(*) FILTER (WHERE forward_return > 0) / count(forward_return) AS win_rate, count(forward_return) AS count FROM f WHERE forward_return IS NOT NULL GROUP BY horizon, period, series, days
UNION ALL
SELECT NULL, p.period, 'benchmark', d.days, avg(bf.r),
       CASE WHEN p.n > 0 THEN count(*) FILTER (WHERE bf.r > 0) / p.n END, count(bf.r)
FROM periods p JOIN range(1, 151) d(days) ON true LEFT JOIN bf ON bf.period = p.period AND bf.days = d.days
GROUP BY p.period, d.days, p.n
