-- Net revenue samples per variant: size, mean, variance, range, label rank.
WITH s AS (
  SELECT experiment_id, user_group, count(*) AS n,
         CAST(sum(commission - cashback) AS DOUBLE) / count(*) AS mean,
         var_samp(CAST(commission - cashback AS DOUBLE)) AS variance,
         min(CAST(commission - cashback AS DOUBLE)) AS min,
         max(CAST(commission - cashback AS DOUBLE)) AS max
  FROM variant_days
  WHERE user_group IS NOT NULL AND commission IS NOT NULL AND cashback IS NOT NULL
  GROUP BY experiment_id, user_group
)
SELECT experiment_id, user_group,
       CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY user_group COLLATE "binary") AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY experiment_id) AS INTEGER) AS n_groups,
       n, mean, variance, min, max
FROM s
