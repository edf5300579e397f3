-- Listings per status and day over the log span.
WITH business AS (
  SELECT id, customerid_hash, version, lifecycleStatus, date, event_ts, vin FROM ad_changes
  QUALIFY row_number() OVER (PARTITION BY id, customerid_hash, version
    ORDER BY date DESC, event_ts DESC, lifecycleStatus DESC, vin DESC NULLS LAST) = 1
), changes AS (
  SELECT *, false AS is_deleted FROM business
  UNION ALL
  SELECT id, customerid_hash, version, lifecycleStatus, date, event_ts, vin, true AS is_deleted FROM ad_deletions
), per_day AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY version DESC, is_deleted DESC, event_ts DESC,
    customerid_hash DESC, lifecycleStatus DESC, vin DESC NULLS LAST) = 1
), intervals AS (
  SELECT *, lead(date) OVER (PARTITION BY id ORDER BY date) AS stop FROM per_day
),
live AS (
  SELECT id, customerid_hash, version, lifecycleStatus,
         greatest(date, DATE '2023-01-01') AS lo,
         least(coalesce(stop - INTERVAL 1 DAY, DATE '2024-12-31'), DATE '2024-12-31') AS hi
  FROM intervals WHERE NOT is_deleted
), days AS (
  SELECT id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date,
         customerid_hash, version, lifecycleStatus
  FROM live WHERE lo <= hi
)
SELECT date, lifecycleStatus, CAST(count(*) AS BIGINT) AS ads FROM days GROUP BY ALL
