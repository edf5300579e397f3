-- Usage rows whose stored totals differ from their array sizes (NULL on either side differs).
SELECT dp_id, dpc_id, date,
       total_users, CAST(len(users) AS BIGINT) AS users_size,
       total_looker_users, CAST(len(looker_users) AS BIGINT) AS looker_users_size,
       total_sas, CAST(len(sas) AS BIGINT) AS sas_size
FROM usage_target
WHERE total_users IS NULL OR users IS NULL OR total_users <> len(users)
   OR total_looker_users IS NULL OR looker_users IS NULL OR total_looker_users <> len(looker_users)
   OR total_sas IS NULL OR sas IS NULL OR total_sas <> len(sas)
