-- Keys stored more than once, with their row count and id range.
SELECT symbol, CAST(date AS DATE) AS date, count(*) AS n_rows, min(id) AS kept_id, max(id) AS last_id
FROM stock_data GROUP BY symbol, CAST(date AS DATE) HAVING count(*) > 1
