-- Days from each type's start without any event of that type.
WITH events AS (
  SELECT * FROM demand_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), mapped AS (
  SELECT e.event_id, e.topic, e.namespace, t.demand_type, e.event_ts, e.received_at,
         CAST(timezone('UTC', e.event_ts) AS DATE) AS date, e.sellerid, e.ad_id, e.ci_name, e.publisher,
         e.publisher_wm, e.is_akamaibot, e.feature
  FROM events e JOIN demand_types t ON e.namespace = t.namespace
),
type_days AS (
  SELECT t.demand_type, CAST(d.day AS DATE) AS date
  FROM (SELECT demand_type, min(added_on) AS added_on FROM demand_types GROUP BY demand_type) t,
       LATERAL (SELECT unnest(generate_series(CAST(t.added_on AS TIMESTAMP), TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS day) d
), daily AS (
  SELECT c.demand_type, c.date, CAST(coalesce(n.n, 0) AS BIGINT) AS n
  FROM type_days c LEFT JOIN (SELECT demand_type, date, count(*) AS n FROM mapped GROUP BY ALL) n
    ON c.demand_type = n.demand_type AND c.date = n.date
)
SELECT demand_type, date FROM daily WHERE n = 0
