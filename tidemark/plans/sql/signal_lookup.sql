-- One day's long scores.
SELECT strftime(date, '%Y-%m-%dT%H:%M:%S') AS date, symbol, 'long' AS horizon, buy_prob_ml_long AS buy_prob, buy_prob_ml_long >= 0.5 AS buy_signal
FROM stock_data WHERE CAST(date AS DATE) = DATE '2026-09-15' AND buy_prob_ml_long IS NOT NULL
