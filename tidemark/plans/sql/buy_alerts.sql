-- Bars appended by an ingest run at which the trend-and-volume rule turns to buy.
WITH m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN CAST(value AS JSON) END AS j FROM bar_feed
),
t AS (
  SELECT *, json_extract_string(j, '$.date') AS dt,
         coalesce(json_type(j) = 'OBJECT'
           AND json_exists(j, '$.symbol') AND json_exists(j, '$.date') AND json_exists(j, '$.open_price')
           AND json_exists(j, '$.close_price') AND json_exists(j, '$.high_price') AND json_exists(j, '$.low_price')
           AND json_exists(j, '$.volume')
           AND json_type(j, '$.symbol') = 'VARCHAR' AND json_type(j, '$.date') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           AND try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') IS NOT NULL
           AND json_type(j, '$.open_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
           AND json_type(j, '$.close_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
           AND json_type(j, '$.high_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
           AND json_type(j, '$.low_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
           AND json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT', 'NULL'), false) AS accepted
  FROM m
),
parsed AS (
  SELECT msg_id, topic_partition, msg_offset, received_at, accepted,
         CASE WHEN accepted THEN json_extract_string(j, '$.symbol') END AS symbol,
         CASE WHEN accepted THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN accepted THEN CAST(json_extract(j, '$.open_price') AS DOUBLE) END AS open_price,
         CASE WHEN accepted THEN CAST(json_extract(j, '$.close_price') AS DOUBLE) END AS close_price,
         CASE WHEN accepted THEN CAST(json_extract(j, '$.high_price') AS DOUBLE) END AS high_price,
         CASE WHEN accepted THEN CAST(json_extract(j, '$.low_price') AS DOUBLE) END AS low_price,
         CASE WHEN accepted THEN CAST(json_extract(j, '$.volume') AS BIGINT) END AS volume
  FROM t
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY received_at, topic_partition, msg_offset) AS rn
    FROM parsed WHERE accepted) WHERE rn = 1
),
stored AS (SELECT DISTINCT symbol, CAST(date AS DATE) AS date FROM stock_data),
new AS (SELECT w.* FROM winners w WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.symbol = w.symbol AND s.date = w.date)),
bars AS (
  SELECT symbol, CAST(date AS DATE) AS date, open_price, close_price, high_price, low_price, volume FROM stock_data
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(date AS DATE) ORDER BY id) = 1
),
grown AS (
  SELECT symbol, date, close_price, volume, false AS is_new FROM bars WHERE symbol <> 'MKT0'
  UNION ALL
  SELECT symbol, date, close_price, volume, true FROM new WHERE symbol <> 'MKT0'
),
means AS (
  SELECT *,
         CASE WHEN count(close_price) OVER ten = 10 THEN avg(close_price) OVER ten END AS fast,
         CASE WHEN count(close_price) OVER twenty = 20 THEN avg(close_price) OVER twenty END AS slow,
         CASE WHEN count(volume) OVER five = 5 THEN avg(volume) OVER five END AS usual
  FROM grown
  WINDOW five AS (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING),
         ten AS (PARTITION BY symbol ORDER BY date ROWS 9 PRECEDING),
         twenty AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
),
rule AS (SELECT *, coalesce(fast > slow AND volume > usual, false) AS buy FROM means)
SELECT symbol, date, close_price, volume FROM rule
QUALIFY is_new AND buy AND NOT lag(buy, 1, false) OVER (PARTITION BY symbol ORDER BY date)
