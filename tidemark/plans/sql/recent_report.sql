-- Newest 100,000 rows.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY date DESC, symbol, id) AS position, id, symbol, date, close_price, volume,
         buy_prob_ml_short, buy_prob_ml_medium, buy_prob_ml_long, buy_ml_short, buy_ml_medium, buy_ml_long
  FROM stock_data) WHERE position <= 100000
