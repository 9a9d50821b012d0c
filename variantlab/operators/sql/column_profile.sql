-- Type, non-null count and distinct count of every feed column.
SELECT 'experiment_id' AS column_name, 'bigint' AS data_type, count(experiment_id) AS non_null, count(DISTINCT experiment_id) AS n_distinct FROM variant_days
UNION ALL SELECT 'date', 'date', count(date), count(DISTINCT date) FROM variant_days
UNION ALL SELECT 'user_group', 'string', count(user_group), count(DISTINCT user_group) FROM variant_days
UNION ALL SELECT 'partner', 'string', count(partner), count(DISTINCT partner) FROM variant_days
UNION ALL SELECT 'buyers', 'bigint', count(buyers), count(DISTINCT buyers) FROM variant_days
UNION ALL SELECT 'commission', 'decimal(18,2)', count(commission), count(DISTINCT commission) FROM variant_days
UNION ALL SELECT 'cashback', 'decimal(18,2)', count(cashback), count(DISTINCT cashback) FROM variant_days
UNION ALL SELECT 'total_sales', 'decimal(18,2)', count(total_sales), count(DISTINCT total_sales) FROM variant_days
UNION ALL SELECT 'loaded_at', 'timestamp', count(loaded_at), count(DISTINCT loaded_at) FROM variant_days
