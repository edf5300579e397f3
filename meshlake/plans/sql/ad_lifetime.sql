-- Days each listing stayed listed.
WITH lifetime AS (
  SELECT id, min(c) AS first_date, min(d) AS deleted_date,
         CAST(date_diff('day', min(c), coalesce(min(d), DATE '2025-01-01')) AS INTEGER) AS listed_days,
         min(d) IS NOT NULL AS is_deleted
  FROM (SELECT id, date AS c, CAST(NULL AS DATE) AS d FROM ad_changes
        UNION ALL SELECT id, NULL, date FROM ad_deletions)
  GROUP BY id
)
SELECT * FROM lifetime
