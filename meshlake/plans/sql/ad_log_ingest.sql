-- Both logs as one table: de-duplicated, completed days in retention, VINs of deleted listings erased.
WITH rows AS (
  SELECT *, false AS is_deleted FROM ad_changes
  QUALIFY row_number() OVER (PARTITION BY id, customerid_hash, version
    ORDER BY date DESC, event_ts DESC, lifecycleStatus DESC, vin DESC NULLS LAST) = 1
  UNION ALL
  SELECT *, true AS is_deleted FROM ad_deletions
  QUALIFY row_number() OVER (PARTITION BY id, customerid_hash, version
    ORDER BY date DESC, event_ts DESC, lifecycleStatus DESC, vin DESC NULLS LAST) = 1
)
SELECT id, customerid_hash, version, lifecycleStatus, date, event_ts,
       CASE WHEN id IN (SELECT id FROM ad_deletions) THEN NULL ELSE vin END AS vin, is_deleted
FROM rows WHERE date < DATE '2024-12-31' AND date >= DATE '2022-12-31'
