-- Answers to every valid request of the log.
WITH req AS (
  SELECT request_id, horizon,
         CAST(try_strptime(date_param, '%Y-%m-%d') AS DATE) AS day,
         CASE WHEN symbol_param IS NULL OR symbol_param = '' THEN NULL ELSE upper(symbol_param) END AS want
  FROM signal_requests
  WHERE horizon IN ('short', 'medium', 'long') AND regexp_full_match(date_param, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
),
scored AS (
  SELECT CAST(date AS DATE) AS day, date, symbol, 'short' AS horizon, buy_prob_ml_short AS p FROM stock_data WHERE buy_prob_ml_short IS NOT NULL
  UNION ALL SELECT CAST(date AS DATE), date, symbol, 'medium', buy_prob_ml_medium FROM stock_data WHERE buy_prob_ml_medium IS NOT NULL
  UNION ALL SELECT CAST(date AS DATE), date, symbol, 'long', buy_prob_ml_long FROM stock_data WHERE buy_prob_ml_long IS NOT NULL
)
SELECT r.request_id, strftime(s.date, '%Y-%m-%dT%H:%M:%S') AS date, s.symbol, s.horizon, s.p AS buy_prob, s.p >= 0.5 AS buy_signal
FROM req r JOIN scored s ON s.day = r.day AND s.horizon = r.horizon AND (r.want IS NULL OR r.want = s.symbol)
WHERE r.day IS NOT NULL
