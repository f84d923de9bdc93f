-- Universe symbols with their domain, '' when unknown.
SELECT s.symbol, coalesce(d.domain, '') AS domain
FROM (SELECT DISTINCT symbol FROM stock_data WHERE symbol <> 'MKT0') s LEFT JOIN symbol_domains d ON s.symbol = d.symbol
