-- Same-weekday volume band per demand type and day.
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
SELECT c.demand_type, c.date, c.n,
       CAST(count(b.n) AS INTEGER) AS baseline_days,
       CASE WHEN count(b.n) >= 3 THEN avg(b.n) END AS mean,
       CASE WHEN count(b.n) >= 3 THEN stddev_samp(b.n) END AS sd,
       CASE WHEN count(b.n) >= 3 THEN avg(b.n) - 2.5 * stddev_samp(b.n) END AS low,
       CASE WHEN count(b.n) >= 3 THEN avg(b.n) + 2.5 * stddev_samp(b.n) END AS high,
       -- exact on integers: (s1 - m*n)^2 * (m-1) <= 6.25 * m * (m*s2 - s1^2)
       CASE WHEN count(b.n) >= 3
            THEN 4 * power(CAST(sum(b.n) AS HUGEINT) - count(b.n) * c.n, 2) * (count(b.n) - 1)
                 <= 25 * count(b.n) * (count(b.n) * sum(CAST(b.n AS HUGEINT) * b.n) - power(CAST(sum(b.n) AS HUGEINT), 2))
       END AS passed
FROM daily c LEFT JOIN daily b
  ON c.demand_type = b.demand_type AND b.date < c.date AND b.date >= c.date - INTERVAL 56 DAY AND date_diff('day', b.date, c.date) % 7 = 0
GROUP BY c.demand_type, c.date, c.n
