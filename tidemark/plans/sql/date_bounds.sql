-- First and last day per symbol and overall.
SELECT symbol, min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date FROM stock_data GROUP BY symbol
UNION ALL
SELECT NULL, min(CAST(date AS DATE)), max(CAST(date AS DATE)) FROM stock_data
