-- The usage table, row for row.
SELECT dp_id, dpc_id, date, users, looker_users, sas, total_sas, total_users, total_looker_users
FROM usage_target
