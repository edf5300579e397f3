-- All-time dealer visits and clicks including imported opening totals.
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
),
dealer_totals AS (
  SELECT sellerid,
    CAST(sum(CASE WHEN demand_type = 'homepage_visit' THEN event_count ELSE 0 END) AS BIGINT) AS homepage_visit,
    CAST(sum(CASE WHEN demand_type IN ('homepage_link_click', 'external_homepage_link_click')
                  THEN event_count ELSE 0 END) AS BIGINT) AS homepage_link_click,
    max(last_updated) AS last_updated
  FROM dealer_counts GROUP BY sellerid
),
imported AS (
  SELECT ad__sellerid AS sellerid,
    CAST(sum(CASE WHEN demand_type = 'homepage_visit' THEN coalesce(event_count, 0) ELSE 0 END) AS BIGINT) AS homepage_visit,
    CAST(sum(CASE WHEN demand_type IN ('homepage_link_click', 'external_homepage_link_click')
                  THEN coalesce(event_count, 0) ELSE 0 END) AS BIGINT) AS homepage_link_click,
    max(imported_at) AS last_updated
  FROM opening_totals
  WHERE demand_type IN ('homepage_visit', 'homepage_link_click', 'external_homepage_link_click')
  GROUP BY ad__sellerid
)
SELECT sellerid, CAST(sum(homepage_visit) AS BIGINT) AS homepage_visit,
       CAST(sum(homepage_link_click) AS BIGINT) AS homepage_link_click, max(last_updated) AS last_updated
FROM (SELECT * FROM dealer_totals UNION ALL SELECT * FROM imported) GROUP BY sellerid