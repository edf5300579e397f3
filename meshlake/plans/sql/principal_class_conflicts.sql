-- Emails flagged as a person on some reads and as a non-person on others.
SELECT principalEmail,
       CAST(count(*) FILTER (WHERE is_user_flag) AS BIGINT) AS user_reads,
       CAST(count(*) FILTER (WHERE NOT is_user_flag) AS BIGINT) AS non_user_reads
FROM query_log WHERE principalEmail IS NOT NULL
GROUP BY principalEmail
HAVING count(*) FILTER (WHERE is_user_flag) > 0 AND count(*) FILTER (WHERE NOT is_user_flag) > 0
