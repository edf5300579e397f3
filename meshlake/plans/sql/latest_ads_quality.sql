-- Freshness and volume band of the latest-listing table.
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
), span AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
), daily AS (
  SELECT s.date, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM span s LEFT JOIN (SELECT date, count(*) AS n FROM latest GROUP BY date) c ON c.date = s.date
), checked AS (
SELECT c.date, c.n,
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
  ON  b.date < c.date AND b.date >= c.date - INTERVAL 56 DAY AND date_diff('day', b.date, c.date) % 7 = 0
GROUP BY c.date, c.n
)
SELECT date, n, n > 0 AS fresh, baseline_days, mean, sd, low, high, passed FROM checked
