-- The benchmark's curve for every period.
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
numbered AS (SELECT *, row_number() OVER (ORDER BY date) AS i FROM bars WHERE symbol = 'MKT0'),
f AS (SELECT d.days, CASE WHEN a.close_price <> 0 THEN b.close_price / a.close_price - 1 END AS r
      FROM numbered a JOIN range(1, 151) d(days) ON true JOIN numbered b ON b.i = a.i + d.days)
SELECT d.days, avg(f.r) AS avg_return,
       CASE WHEN count(f.r) > 0 THEN count(*) FILTER (WHERE f.r > 0) / count(f.r) END AS win_rate
FROM range(1, 151) d(days) LEFT JOIN f ON f.days = d.days GROUP BY d.days
