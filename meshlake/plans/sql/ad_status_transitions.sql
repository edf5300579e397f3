-- Monthly counts of status changes.
WITH business AS (
  SELECT id, customerid_hash, version, lifecycleStatus, date, event_ts, vin FROM ad_changes
  QUALIFY row_number() OVER (PARTITION BY id, customerid_hash, version
    ORDER BY date DESC, event_ts DESC, lifecycleStatus DESC, vin DESC NULLS LAST) = 1
), changes AS (
  SELECT *, false AS is_deleted FROM business
  UNION ALL
  SELECT id, customerid_hash, version, lifecycleStatus, date, event_ts, vin, true AS is_deleted FROM ad_deletions
), steps AS (
  SELECT date, lag(lifecycleStatus) OVER (PARTITION BY id ORDER BY date, version, is_deleted, event_ts,
           customerid_hash, lifecycleStatus, vin NULLS FIRST) AS from_status,
         lifecycleStatus AS to_status
  FROM changes
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, from_status, to_status, CAST(count(*) AS BIGINT) AS transitions
FROM steps WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY ALL
