-- Stored rows and distinct days per symbol.
SELECT symbol, count(*) AS n_rows, count(DISTINCT CAST(date AS DATE)) AS n_days FROM stock_data GROUP BY symbol
