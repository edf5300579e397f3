-- Daily row counts of both logs over the span.
WITH span AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
), daily AS (
  SELECT l.log, s.date, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM (SELECT 'business' AS log UNION ALL SELECT 'deleted') l CROSS JOIN span s
  LEFT JOIN (SELECT 'business' AS log, date, count(*) AS n FROM ad_changes GROUP BY date
             UNION ALL SELECT 'deleted', date, count(*) FROM ad_deletions GROUP BY date) c
    ON c.log = l.log AND c.date = s.date
)
SELECT log, date, n, n > 0 AS passed FROM daily
