-- One row per listing, seller and version of the change log.
WITH business AS (
  SELECT id, customerid_hash, version, lifecycleStatus, date, event_ts, vin FROM ad_changes
  QUALIFY row_number() OVER (PARTITION BY id, customerid_hash, version
    ORDER BY date DESC, event_ts DESC, lifecycleStatus DESC, vin DESC NULLS LAST) = 1
)
SELECT * FROM business
