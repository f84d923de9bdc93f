-- Typed feed messages with their accepted flag.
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
)
SELECT msg_id, accepted, symbol, date, open_price, close_price, high_price, low_price, volume FROM parsed
