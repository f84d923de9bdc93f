-- The table after the append.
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
history AS (
-- Vendor history as local-day bars.
SELECT symbol, CAST(bar_start AT TIME ZONE exchange_tz AS DATE) AS date,
       CASE WHEN isnan(open_px) THEN NULL ELSE open_px END AS open_price,
       CASE WHEN isnan(high_px) THEN NULL ELSE high_px END AS high_price,
       CASE WHEN isnan(low_px) THEN NULL ELSE low_px END AS low_price,
       CASE WHEN isnan(close_px) THEN NULL ELSE close_px END AS close_price,
       CASE WHEN isnan(volume_qty) THEN NULL ELSE CAST(trunc(volume_qty) AS BIGINT) END AS volume
FROM vendor_history WHERE CAST(bar_start AT TIME ZONE exchange_tz AS DATE) >= DATE '2021-01-01'
),
payloads AS (
-- Typed bars from daily-series payloads.
WITH p AS (
  SELECT fetch_id, symbol, json_extract(payload, '$."Time Series (Daily)"') AS ts
  FROM vendor_payloads WHERE json_valid(payload)
),
e AS (SELECT fetch_id, symbol, ts, unnest(json_keys(ts)) AS k FROM p WHERE json_type(ts) = 'OBJECT'),
v AS (SELECT fetch_id, symbol, k, json_extract(ts, '$."' || k || '"') AS entry FROM e)
SELECT fetch_id, symbol, CAST(try_strptime(k, '%Y-%m-%d') AS DATE) AS date,
       TRY_CAST(trim(json_extract_string(entry, '$."1. open"')) AS DOUBLE) AS open_price,
       TRY_CAST(trim(json_extract_string(entry, '$."2. high"')) AS DOUBLE) AS high_price,
       TRY_CAST(trim(json_extract_string(entry, '$."3. low"')) AS DOUBLE) AS low_price,
       TRY_CAST(trim(json_extract_string(entry, '$."4. close"')) AS DOUBLE) AS close_price,
       TRY_CAST(trim(json_extract_string(entry, '$."5. volume"')) AS BIGINT) AS volume
FROM v
),
closes AS (
  SELECT 'table' AS source, symbol, CAST(date AS DATE) AS date, close_price FROM stock_data
  UNION ALL SELECT 'feed', symbol, date, close_price FROM parsed WHERE accepted
  UNION ALL SELECT 'history', symbol, date, close_price FROM history
  UNION ALL SELECT 'payloads', symbol, date, close_price FROM payloads
)
SELECT symbol, date, CAST(count(DISTINCT source) AS INTEGER) AS n_sources, min(close_price) AS min_close, max(close_price) AS max_close,
       CASE WHEN min(close_price) > 0 THEN max(close_price) / min(close_price) - 1 END AS spread
FROM closes WHERE close_price IS NOT NULL AND NOT isnan(close_price)
GROUP BY symbol, date HAVING count(DISTINCT source) >= 2
