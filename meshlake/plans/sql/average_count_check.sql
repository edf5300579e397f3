-- Same-weekday volume band of both logs.
WITH span AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
), daily AS (
  SELECT l.log, s.date, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM (SELECT 'business' AS log UNION ALL SELECT 'deleted') l CROSS JOIN span s
  LEFT JOIN (SELECT 'business' AS log, date, count(*) AS n FROM ad_changes GROUP BY date
             UNION ALL SELECT 'deleted', date, count(*) FROM ad_deletions GROUP BY date) c
    ON c.log = l.log AND c.date = s.date
)
SELECT c.log, c.date, c.n,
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
  ON c.log = b.log AND b.date < c.date AND b.date >= c.date - INTERVAL 56 DAY AND date_diff('day', b.date, c.date) % 7 = 0
GROUP BY c.log, c.date, c.n
