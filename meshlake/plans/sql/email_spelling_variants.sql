-- Emails spelled several ways that differ only in case or surrounding white space.
WITH spelled AS (
  SELECT principalEmail, count(*) AS n FROM query_log WHERE principalEmail IS NOT NULL GROUP BY principalEmail
)
SELECT lower(regexp_replace(principalEmail, '^\s+|\s+$', '', 'g')) AS normalized,
       list_sort(list(principalEmail)) AS spellings,
       CAST(count(*) AS BIGINT) AS n_spellings,
       CAST(sum(n) AS BIGINT) AS reads
FROM spelled GROUP BY 1 HAVING count(*) >= 2
