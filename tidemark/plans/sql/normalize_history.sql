-- Vendor history as local-day bars.
SELECT symbol, CAST(bar_start AT TIME ZONE exchange_tz AS DATE) AS date,
       CASE WHEN isnan(open_px) THEN NULL ELSE open_px END AS open_price,
       CASE WHEN isnan(high_px) THEN NULL ELSE high_px END AS high_price,
       CASE WHEN isnan(low_px) THEN NULL ELSE low_px END AS low_price,
       CASE WHEN isnan(close_px) THEN NULL ELSE close_px END AS close_price,
       CASE WHEN isnan(volume_qty) THEN NULL ELSE CAST(trunc(volume_qty) AS BIGINT) END AS volume
FROM vendor_history WHERE CAST(bar_start AT TIME ZONE exchange_tz AS DATE) >= DATE '2021-01-01'
