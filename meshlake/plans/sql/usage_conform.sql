-- Usage rows breaking the declared schema (the stored column types already match it).
SELECT dp_id, dpc_id, date, 'date_null' AS reason FROM usage_target WHERE date IS NULL
