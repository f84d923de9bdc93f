-- The benchmark export, line by line.
SELECT row_number() OVER (ORDER BY CAST(date AS DATE), id) AS line, CAST(date AS DATE) AS date, close_price
FROM stock_data WHERE symbol = 'MKT0'
