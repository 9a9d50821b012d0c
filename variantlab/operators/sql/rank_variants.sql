-- Best and runner-up variant per experiment by total net revenue.
WITH t AS (
  SELECT experiment_id, user_group, CAST(sum(commission - cashback) AS DECIMAL(29,2)) AS total
  FROM variant_days
  WHERE user_group IS NOT NULL
  GROUP BY experiment_id, user_group
  HAVING count(commission - cashback) > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id
                               ORDER BY coalesce(total, 0) DESC, user_group COLLATE "binary") AS pos
  FROM t
)
SELECT experiment_id,
       max(CASE WHEN pos = 1 THEN user_group END) AS best_variant,
       max(CASE WHEN pos = 1 THEN total END) AS best_net_revenue,
       max(CASE WHEN pos = 2 THEN user_group END) AS runner_up,
       max(CASE WHEN pos = 2 THEN total END) AS runner_up_net_revenue
FROM r
GROUP BY experiment_id
