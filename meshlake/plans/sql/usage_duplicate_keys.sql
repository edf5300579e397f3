-- Usage keys held by two or more rows, with row and distinct-version counts.
WITH versions AS (
  SELECT dp_id, dpc_id, date, users, looker_users, sas, total_sas, total_users, total_looker_users,
         count(*) AS n
  FROM usage_target
  GROUP BY dp_id, dpc_id, date, users, looker_users, sas, total_sas, total_users, total_looker_users
)
SELECT dp_id, dpc_id, date, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM versions GROUP BY dp_id, dpc_id, date HAVING sum(n) >= 2
