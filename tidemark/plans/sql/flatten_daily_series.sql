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
