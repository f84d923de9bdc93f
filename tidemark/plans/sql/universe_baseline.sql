-- Pooled out-of-sample curves.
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
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i FROM kept),
f AS (SELECT h.horizon, d.days, CASE WHEN a.close_price <> 0 THEN b.close_price / a.close_price - 1 END AS forward_return
      FROM numbered a JOIN (VALUES ('short', 10), ('long', 150)) h(horizon, hd) ON true
      JOIN range(1, 151) d(days) ON d.days <= h.hd
      JOIN numbered b ON b.symbol = a.symbol AND b.i = a.i + d.days)
SELECT horizon, days, avg(forward_return) AS avg_return, count(*) FILTER (WHERE forward_return > 0) / count(forward_return) AS win_rate
FROM f WHERE forward_return IS NOT NULL GROUP BY horizon, days
