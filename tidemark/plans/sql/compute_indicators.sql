-- The 40-column indicator panel.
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
),
ch AS (SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS d FROM universe),
g AS (SELECT *, CASE WHEN d > 0 THEN d ELSE 0.0 END AS gain, CASE WHEN d < 0 THEN -d ELSE 0.0 END AS loss FROM ch),
w AS (
  SELECT symbol, date, close_price, volume,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS sma_3,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS sma_5,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS sma_10,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) = 26 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) END AS sma_26,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) = 100 THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) END AS sma_100,
         close_price - lag(close_price, 1) OVER s AS momentum_1,
         close_price - lag(close_price, 3) OVER s AS momentum_3,
         close_price - lag(close_price, 5) OVER s AS momentum_5,
         close_price - lag(close_price, 10) OVER s AS momentum_10,
         close_price - lag(close_price, 20) OVER s AS momentum_20,
         close_price - lag(close_price, 50) OVER s AS momentum_50,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS volatility_3,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS volatility_5,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS volatility_10,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS volatility_20,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS volatility_50,
         CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) = 100 THEN stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) END AS volatility_100,
         coalesce(volume > (CASE WHEN count(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END), false) AS volume_confirm
  FROM universe WINDOW s AS (PARTITION BY symbol ORDER BY date)
),
r AS (SELECT symbol, date, CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN CASE WHEN avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) > 0 THEN 100 - 100 / (1 + avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) WHEN avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) > 0 THEN 100.0 END END AS rsi_3, CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN CASE WHEN avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) > 0 THEN 100 - 100 / (1 + avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) WHEN avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) > 0 THEN 100.0 END END AS rsi_7, CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN CASE WHEN avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) > 0 THEN 100 - 100 / (1 + avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) / avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) WHEN avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) > 0 THEN 100.0 END END AS rsi_14, CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) = 28 THEN CASE WHEN avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) > 0 THEN 100 - 100 / (1 + avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) / avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)) WHEN avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) > 0 THEN 100.0 END END AS rsi_28 FROM g)
SELECT w.symbol,
       w.date,
       w.close_price,
       w.volume,
       w.sma_3,
       w.sma_5,
       w.sma_10,
       w.sma_20,
       w.sma_26,
       w.sma_50,
       w.sma_100,
       rec.e3 AS ema_3,
       rec.e5 AS ema_5,
       rec.e10 AS ema_10,
       rec.e20 AS ema_20,
       rec.e26 AS ema_26,
       rec.e50 AS ema_50,
       rec.e100 AS ema_100,
       rec.e3 - rec.e8 AS macd_short,
       rec.sig_short AS macd_signal_short,
       rec.e12 - rec.e26 AS macd_medium,
       rec.sig_medium AS macd_signal_medium,
       rec.e26 - rec.e100 AS macd_long,
       rec.sig_long AS macd_signal_long,
       w.momentum_1,
       w.momentum_3,
       w.momentum_5,
       w.momentum_10,
       w.momentum_20,
       w.momentum_50,
       w.volatility_3,
       w.volatility_5,
       w.volatility_10,
       w.volatility_20,
       w.volatility_50,
       w.volatility_100,
       r.rsi_3,
       r.rsi_7,
       r.rsi_14,
       r.rsi_28,
       coalesce(w.sma_10 > w.sma_20, false) AS uptrend,
       w.volume_confirm,
       CAST(coalesce(w.sma_10 > w.sma_20, false) AS INT) + CAST(w.volume_confirm AS INT) AS score,
       CAST(coalesce(w.sma_10 > w.sma_20, false) AS INT) + CAST(w.volume_confirm AS INT) >= 2 AS buy_signal
FROM w JOIN rec USING (symbol, date) JOIN r USING (symbol, date)
