-- The signals export, line by line.
SELECT row_number() OVER (ORDER BY symbol, CAST(date AS DATE), id) AS line, id, symbol, CAST(date AS DATE) AS date,
       open_price, close_price, high_price, low_price, volume, buy_prob_ml_short, buy_prob_ml_medium, buy_prob_ml_long,
       buy_ml_short, buy_ml_medium, buy_ml_long, ml_processed
FROM stock_data WHERE symbol <> 'MKT0'
