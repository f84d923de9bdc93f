-- Daily value of holding each day's top-scored stocks, beside the benchmark.
WITH first_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(date AS DATE) AS day,
           row_number() OVER (PARTITION BY symbol, CAST(date AS DATE) ORDER BY id) AS rn
    FROM stock_data)
  WHERE rn = 1
),
bars AS (
  SELECT symbol, day AS date, open_price, close_price, high_price, low_price, volume, buy_prob_ml_short, buy_prob_ml_medium, buy_prob_ml_long FROM first_rows
),
rets AS (
  SELECT *, CASE WHEN close_price <> 0 THEN lead(close_price) OVER (PARTITION BY symbol ORDER BY date) / close_price - 1 END AS r FROM bars
),
scored AS (
  SELECT 'short' AS horizon, date, r, buy_prob_ml_short AS p FROM rets WHERE symbol <> 'MKT0'
  UNION ALL
  SELECT 'medium' AS horizon, date, r, buy_prob_ml_medium AS p FROM rets WHERE symbol <> 'MKT0'
  UNION ALL
  SELECT 'long' AS horizon, date, r, buy_prob_ml_long AS p FROM rets WHERE symbol <> 'MKT0'
),
ranked AS (
  SELECT *, quantile_cont(p, 0.8) OVER (PARTITION BY horizon, date) AS least
  FROM scored WHERE date >= DATE '2024-01-01' AND NOT isnan(p)
),
daily AS (
  SELECT horizon, date, count(*) FILTER (p >= least) AS n_held, coalesce(avg(r) FILTER (p >= least), 0) AS portfolio_return
  FROM ranked GROUP BY horizon, date
),
both_returns AS (
  SELECT d.*, coalesce(m.r, 0) AS benchmark_return FROM daily d LEFT JOIN (SELECT date, r FROM rets WHERE symbol = 'MKT0') m ON m.date = d.date
)
SELECT horizon, date, n_held, portfolio_return, benchmark_return,
       product(1 + portfolio_return) OVER w AS portfolio_value, product(1 + benchmark_return) OVER w AS benchmark_value
FROM both_returns WINDOW w AS (PARTITION BY horizon ORDER BY date)
