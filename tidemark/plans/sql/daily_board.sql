-- The latest day's board by bucket.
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
kept AS (SELECT symbol, day AS date, close_price, buy_prob_ml_long AS p FROM first_rows WHERE symbol <> 'MKT0' AND day >= DATE '2024-01-01'),
q AS (SELECT quantile_cont(p, 0.2) FILTER (WHERE NOT isnan(p)) AS lo, quantile_cont(p, 0.8) FILTER (WHERE NOT isnan(p)) AS hi FROM kept),
latest AS (SELECT symbol, arg_max(close_price, date) FILTER (WHERE close_price IS NOT NULL) AS lc FROM kept GROUP BY symbol)
SELECT CASE WHEN p >= hi THEN 'buy' WHEN p <= lo THEN 'sell' ELSE 'hold' END AS bucket, k.symbol,
       coalesce(d.domain, '') AS domain, strftime(k.date, '%m/%d/%Y') AS date_text,
       CASE WHEN k.close_price IS NULL THEN 'NA' ELSE '$' || format('{:,.2f}', k.close_price) END AS close_text,
       CASE WHEN l.lc IS NULL THEN 'NA' ELSE '$' || format('{:,.2f}', l.lc) END AS latest_close_text
FROM kept k CROSS JOIN q LEFT JOIN latest l ON l.symbol = k.symbol LEFT JOIN symbol_domains d ON d.symbol = k.symbol
WHERE k.date = (SELECT max(date) FROM kept)
