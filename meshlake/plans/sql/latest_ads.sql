-- Latest state of every listing across both logs.
WITH business AS (
  SELECT id, customerid_hash, version, lifecycleStatus, date, event_ts, vin FROM ad_changes
  QUALIFY row_number() OVER (PARTITION BY id, customerid_hash, version
    ORDER BY date DESC, event_ts DESC, lifecycleStatus DESC, vin DESC NULLS LAST) = 1
), changes AS (
  SELECT *, false AS is_deleted FROM business
  UNION ALL
  SELECT id, customerid_hash, version, lifecycleStatus, date, event_ts, vin, true AS is_deleted FROM ad_deletions
), latest AS (
  SELECT id, customerid_hash, version, lifecycleStatus, date,
         CASE WHEN id IN (SELECT id FROM ad_deletions) THEN NULL ELSE vin END AS vin, is_deleted
  FROM changes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, is_deleted DESC, date DESC, event_ts DESC,
    customerid_hash DESC, lifecycleStatus DESC, vin DESC NULLS LAST) = 1
)
SELECT * FROM latest
