-- Stored buy flags at 0.75.
SELECT id, coalesce(buy_prob_ml_short >= 0.75, false) AS buy_short, coalesce(buy_prob_ml_medium >= 0.75, false) AS buy_medium, coalesce(buy_prob_ml_long >= 0.75, false) AS buy_long FROM stock_data
