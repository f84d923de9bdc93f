-- EMAs by recursion: gap-weighted after nulls, repeated at nulls.
WITH RECURSIVE first_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(date AS DATE) AS day,
           row_number() OVER (PARTITION BY symbol, CAST(date AS DATE) ORDER BY id) AS rn
    FROM stock_data)
  WHERE rn = 1
),
bars AS (
  SELECT symbol, day AS date, open_price, close_price, high_price, low_price, volume FROM first_rows
),
universe AS (SELECT * FROM bars WHERE symbol <> 'MKT0'),
numbered AS (SELECT symbol, date, close_price, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i FROM universe),
rec AS (
  SELECT n.symbol, n.date, n.i, n.close_price AS e3, n.close_price AS e5, n.close_price AS e8, n.close_price AS e10, n.close_price AS e12, n.close_price AS e20, n.close_price AS e26, n.close_price AS e50, n.close_price AS e100, 0 AS k, n.close_price - n.close_price AS sig_short, n.close_price - n.close_price AS sig_medium, n.close_price - n.close_price AS sig_long
  FROM numbered n WHERE n.i = 1
  UNION ALL
  SELECT n.symbol, n.date, n.i,
         CASE WHEN n.close_price IS NULL THEN r.e3 WHEN r.e3 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (3 + 1)), r.k + 1) * r.e3 + (2.0 / (3 + 1)) * n.close_price) / (pow(1 - (2.0 / (3 + 1)), r.k + 1) + (2.0 / (3 + 1))) END AS e3,
         CASE WHEN n.close_price IS NULL THEN r.e5 WHEN r.e5 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (5 + 1)), r.k + 1) * r.e5 + (2.0 / (5 + 1)) * n.close_price) / (pow(1 - (2.0 / (5 + 1)), r.k + 1) + (2.0 / (5 + 1))) END AS e5,
         CASE WHEN n.close_price IS NULL THEN r.e8 WHEN r.e8 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (8 + 1)), r.k + 1) * r.e8 + (2.0 / (8 + 1)) * n.close_price) / (pow(1 - (2.0 / (8 + 1)), r.k + 1) + (2.0 / (8 + 1))) END AS e8,
         CASE WHEN n.close_price IS NULL THEN r.e10 WHEN r.e10 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (10 + 1)), r.k + 1) * r.e10 + (2.0 / (10 + 1)) * n.close_price) / (pow(1 - (2.0 / (10 + 1)), r.k + 1) + (2.0 / (10 + 1))) END AS e10,
         CASE WHEN n.close_price IS NULL THEN r.e12 WHEN r.e12 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (12 + 1)), r.k + 1) * r.e12 + (2.0 / (12 + 1)) * n.close_price) / (pow(1 - (2.0 / (12 + 1)), r.k + 1) + (2.0 / (12 + 1))) END AS e12,
         CASE WHEN n.close_price IS NULL THEN r.e20 WHEN r.e20 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (20 + 1)), r.k + 1) * r.e20 + (2.0 / (20 + 1)) * n.close_price) / (pow(1 - (2.0 / (20 + 1)), r.k + 1) + (2.0 / (20 + 1))) END AS e20,
         CASE WHEN n.close_price IS NULL THEN r.e26 WHEN r.e26 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (26 + 1)), r.k + 1) * r.e26 + (2.0 / (26 + 1)) * n.close_price) / (pow(1 - (2.0 / (26 + 1)), r.k + 1) + (2.0 / (26 + 1))) END AS e26,
         CASE WHEN n.close_price IS NULL THEN r.e50 WHEN r.e50 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (50 + 1)), r.k + 1) * r.e50 + (2.0 / (50 + 1)) * n.close_price) / (pow(1 - (2.0 / (50 + 1)), r.k + 1) + (2.0 / (50 + 1))) END AS e50,
         CASE WHEN n.close_price IS NULL THEN r.e100 WHEN r.e100 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (100 + 1)), r.k + 1) * r.e100 + (2.0 / (100 + 1)) * n.close_price) / (pow(1 - (2.0 / (100 + 1)), r.k + 1) + (2.0 / (100 + 1))) END AS e100,
         CASE WHEN n.close_price IS NULL AND r.e3 IS NOT NULL THEN r.k + 1 ELSE 0 END AS k,
         CASE WHEN r.sig_short IS NULL THEN ((CASE WHEN n.close_price IS NULL THEN r.e3 WHEN r.e3 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (3 + 1)), r.k + 1) * r.e3 + (2.0 / (3 + 1)) * n.close_price) / (pow(1 - (2.0 / (3 + 1)), r.k + 1) + (2.0 / (3 + 1))) END) - (CASE WHEN n.close_price IS NULL THEN r.e8 WHEN r.e8 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (8 + 1)), r.k + 1) * r.e8 + (2.0 / (8 + 1)) * n.close_price) / (pow(1 - (2.0 / (8 + 1)), r.k + 1) + (2.0 / (8 + 1))) END)) ELSE (1 - (2.0 / (3 + 1))) * r.sig_short + (2.0 / (3 + 1)) * ((CASE WHEN n.close_price IS NULL THEN r.e3 WHEN r.e3 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (3 + 1)), r.k + 1) * r.e3 + (2.0 / (3 + 1)) * n.close_price) / (pow(1 - (2.0 / (3 + 1)), r.k + 1) + (2.0 / (3 + 1))) END) - (CASE WHEN n.close_price IS NULL THEN r.e8 WHEN r.e8 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (8 + 1)), r.k + 1) * r.e8 + (2.0 / (8 + 1)) * n.close_price) / (pow(1 - (2.0 / (8 + 1)), r.k + 1) + (2.0 / (8 + 1))) END)) END AS sig_short,
         CASE WHEN r.sig_medium IS NULL THEN ((CASE WHEN n.close_price IS NULL THEN r.e12 WHEN r.e12 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (12 + 1)), r.k + 1) * r.e12 + (2.0 / (12 + 1)) * n.close_price) / (pow(1 - (2.0 / (12 + 1)), r.k + 1) + (2.0 / (12 + 1))) END) - (CASE WHEN n.close_price IS NULL THEN r.e26 WHEN r.e26 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (26 + 1)), r.k + 1) * r.e26 + (2.0 / (26 + 1)) * n.close_price) / (pow(1 - (2.0 / (26 + 1)), r.k + 1) + (2.0 / (26 + 1))) END)) ELSE (1 - (2.0 / (9 + 1))) * r.sig_medium + (2.0 / (9 + 1)) * ((CASE WHEN n.close_price IS NULL THEN r.e12 WHEN r.e12 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (12 + 1)), r.k + 1) * r.e12 + (2.0 / (12 + 1)) * n.close_price) / (pow(1 - (2.0 / (12 + 1)), r.k + 1) + (2.0 / (12 + 1))) END) - (CASE WHEN n.close_price IS NULL THEN r.e26 WHEN r.e26 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (26 + 1)), r.k + 1) * r.e26 + (2.0 / (26 + 1)) * n.close_price) / (pow(1 - (2.0 / (26 + 1)), r.k + 1) + (2.0 / (26 + 1))) END)) END AS sig_medium,
         CASE WHEN r.sig_long IS NULL THEN ((CASE WHEN n.close_price IS NULL THEN r.e26 WHEN r.e26 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (26 + 1)), r.k + 1) * r.e26 + (2.0 / (26 + 1)) * n.close_price) / (pow(1 - (2.0 / (26 + 1)), r.k + 1) + (2.0 / (26 + 1))) END) - (CASE WHEN n.close_price IS NULL THEN r.e100 WHEN r.e100 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (100 + 1)), r.k + 1) * r.e100 + (2.0 / (100 + 1)) * n.close_price) / (pow(1 - (2.0 / (100 + 1)), r.k + 1) + (2.0 / (100 + 1))) END)) ELSE (1 - (2.0 / (18 + 1))) * r.sig_long + (2.0 / (18 + 1)) * ((CASE WHEN n.close_price IS NULL THEN r.e26 WHEN r.e26 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (26 + 1)), r.k + 1) * r.e26 + (2.0 / (26 + 1)) * n.close_price) / (pow(1 - (2.0 / (26 + 1)), r.k + 1) + (2.0 / (26 + 1))) END) - (CASE WHEN n.close_price IS NULL THEN r.e100 WHEN r.e100 IS NULL THEN n.close_price ELSE (pow(1 - (2.0 / (100 + 1)), r.k + 1) * r.e100 + (2.0 / (100 + 1)) * n.close_price) / (pow(1 - (2.0 / (100 + 1)), r.k + 1) + (2.0 / (100 + 1))) END)) END AS sig_long
  FROM rec r JOIN numbered n ON n.symbol = r.symbol AND n.i = r.i + 1
)
SELECT symbol, date, e3 AS ema_3, e5 AS ema_5, e10 AS ema_10, e20 AS ema_20, e26 AS ema_26, e50 AS ema_50, e100 AS ema_100 FROM rec
