-- Daily dealer visits of December 2024.
WITH events AS (
  SELECT * FROM demand_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), mapped AS (
  SELECT e.event_id, e.topic, e.namespace, t.demand_type, e.event_ts, e.received_at,
         CAST(timezone('UTC', e.event_ts) AS DATE) AS date, e.sellerid, e.ad_id, e.ci_name, e.publisher,
         e.publisher_wm, e.is_akamaibot, e.feature
  FROM events e JOIN demand_types t ON e.namespace = t.namespace
),
dealer_counts AS (
  SELECT date, sellerid, ci_name AS ci__name, publisher, namespace, demand_type,
         CAST(count(*) AS BIGINT) AS event_count, TIMESTAMPTZ '2025-01-01 07:00:00+00' AS last_updated
  FROM mapped
  WHERE demand_type IN ('homepage_visit', 'external_homepage_link_click', 'homepage_link_click')
  GROUP BY ALL
)
SELECT * FROM dealer_counts WHERE date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
