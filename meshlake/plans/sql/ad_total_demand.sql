-- All-time ad demand per seller and ad.
WITH events AS (
  SELECT * FROM demand_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), mapped AS (
  SELECT e.event_id, e.topic, e.namespace, t.demand_type, e.event_ts, e.received_at,
         CAST(timezone('UTC', e.event_ts) AS DATE) AS date, e.sellerid, e.ad_id, e.ci_name, e.publisher,
         e.publisher_wm, e.is_akamaibot, e.feature
  FROM events e JOIN demand_types t ON e.namespace = t.namespace
),
ad_counts AS (
  SELECT date, sellerid AS ad__sellerid, ad_id AS ad__id, ci_name AS ci__name, publisher, publisher_wm,
         namespace, demand_type, is_akamaibot, feature, CAST(count(*) AS BIGINT) AS event_count,
         TIMESTAMPTZ '2025-01-01 07:00:00+00' AS last_updated
  FROM mapped
  WHERE demand_type IN ('ad_view', 'parking', 'printout', 'precall', 'postcall', 'email_contact')
  GROUP BY ALL
),
ad_totals AS (
  SELECT ad__sellerid, ad__id,
    CAST(sum(CASE WHEN demand_type = 'ad_view' THEN event_count ELSE 0 END) AS BIGINT) AS ad_view,
    CAST(sum(CASE WHEN demand_type = 'precall' THEN event_count ELSE 0 END) AS BIGINT) AS precall,
    CAST(sum(CASE WHEN demand_type = 'postcall' THEN event_count ELSE 0 END) AS BIGINT) AS postcall,
    CAST(sum(CASE WHEN demand_type = 'email_contact' THEN event_count ELSE 0 END) AS BIGINT) AS email_contact,
    CAST(sum(CASE WHEN demand_type = 'parking' THEN event_count ELSE 0 END) AS BIGINT) AS parking,
    CAST(sum(CASE WHEN demand_type = 'printout' THEN event_count ELSE 0 END) AS BIGINT) AS printout,
    max(last_updated) AS last_updated
  FROM ad_counts GROUP BY ad__sellerid, ad__id
)
SELECT * FROM ad_totals
