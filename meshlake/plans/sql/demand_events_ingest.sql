-- Landed demand events: first delivery of each id, mapped namespaces only.
WITH events AS (
  SELECT * FROM demand_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), mapped AS (
  SELECT e.event_id, e.topic, e.namespace, t.demand_type, e.event_ts, e.received_at,
         CAST(timezone('UTC', e.event_ts) AS DATE) AS date, e.sellerid, e.ad_id, e.ci_name, e.publisher,
         e.publisher_wm, e.is_akamaibot, e.feature
  FROM events e JOIN demand_types t ON e.namespace = t.namespace
)
SELECT * FROM mapped
