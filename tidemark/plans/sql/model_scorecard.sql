-- Hit rates and AUC of the stored scores, the AUC by comparing every winner with every loser.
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
universe AS (SELECT * FROM bars WHERE symbol <> 'MKT0'),
att AS (
  SELECT u.symbol, u.date, u.close_price, u.buy_prob_ml_short, u.buy_prob_ml_medium, u.buy_prob_ml_long, b.close_price AS spy_close
  FROM universe u LEFT JOIN (SELECT date, close_price FROM bars WHERE symbol = 'MKT0') b ON u.date = b.date
),
rets AS (
  SELECT 'short' AS horizon, date, buy_prob_ml_short AS p,
         CASE WHEN close_price <> 0 THEN lead(close_price, 5) OVER (PARTITION BY symbol ORDER BY date) / close_price - 1 END AS r,
         CASE WHEN spy_close <> 0 THEN lead(spy_close, 5) OVER (PARTITION BY symbol ORDER BY date) / spy_close - 1 END AS m
  FROM att
  UNION ALL
  SELECT 'medium' AS horizon, date, buy_prob_ml_medium AS p,
         CASE WHEN close_price <> 0 THEN lead(close_price, 20) OVER (PARTITION BY symbol ORDER BY date) / close_price - 1 END AS r,
         CASE WHEN spy_close <> 0 THEN lead(spy_close, 20) OVER (PARTITION BY symbol ORDER BY date) / spy_close - 1 END AS m
  FROM att
  UNION ALL
  SELECT 'long' AS horizon, date, buy_prob_ml_long AS p,
         CASE WHEN close_price <> 0 THEN lead(close_price, 60) OVER (PARTITION BY symbol ORDER BY date) / close_price - 1 END AS r,
         CASE WHEN spy_close <> 0 THEN lead(spy_close, 60) OVER (PARTITION BY symbol ORDER BY date) / spy_close - 1 END AS m
  FROM att
),
scored AS (
  SELECT horizon, unnest(['all', CAST(year(date) AS VARCHAR)]) AS period, p, CAST(r > m AS INT) AS label
  FROM rets WHERE date >= DATE '2024-01-01' AND NOT isnan(p) AND r IS NOT NULL AND m IS NOT NULL
),
counts AS (SELECT horizon, period, p, sum(label) AS won, sum(1 - label) AS lost FROM scored GROUP BY ALL),
pairs AS (
  SELECT horizon, period, sum(a.won * b.lost * CASE WHEN a.p > b.p THEN 1 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS ahead
  FROM counts a JOIN counts b USING (horizon, period) GROUP BY ALL
)
SELECT horizon, period, count(*) AS n_bars, avg(label) AS outperform_rate,
       avg(CAST((p >= 0.5) = (label = 1) AS INT)) AS accuracy,
       avg(label) FILTER (p >= 0.75) AS buy_precision,
       any_value(ahead) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM scored JOIN pairs USING (horizon, period) GROUP BY horizon, period
