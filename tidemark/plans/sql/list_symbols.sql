-- Distinct universe tickers with their rank.
SELECT symbol, row_number() OVER (ORDER BY symbol) AS position
FROM (SELECT DISTINCT symbol FROM stock_data WHERE symbol <> 'MKT0')
