-- Bar-chart data of every valid feed experiment: four totals per variant.
WITH rows_ AS (
  SELECT experiment_id, date, user_group, partner, buyers, commission, cashback, total_sales, count(*) AS copies
  FROM variant_days
  GROUP BY ALL
), checks AS (
  SELECT experiment_id
  FROM rows_
  GROUP BY experiment_id
  HAVING NOT bool_or(date IS NULL OR user_group IS NULL OR partner IS NULL OR buyers IS NULL OR commission IS NULL
                     OR cashback IS NULL OR total_sales IS NULL)
     AND count(DISTINCT user_group) >= 2
     AND count(DISTINCT partner) = 1
     AND NOT coalesce(bool_or(buyers < 0), false)
     AND NOT coalesce(bool_or(commission < 0 OR cashback < 0 OR total_sales < 0), false)
), s AS (
  SELECT experiment_id, user_group,
         CAST(sum(commission - cashback) AS DOUBLE) AS total_net_revenue,
         CAST(sum(total_sales) AS DOUBLE) AS total_sales,
         CAST(sum(cashback) AS DOUBLE) AS total_cashback,
         CAST(sum(buyers) AS DOUBLE) AS total_buyers
  FROM variant_days
  WHERE experiment_id IN (SELECT experiment_id FROM checks) AND user_group IS NOT NULL
  GROUP BY experiment_id, user_group
), p AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY user_group COLLATE "binary") AS INTEGER) AS position
  FROM s
), c AS (
  SELECT experiment_id, 'total_net_revenue' AS chart, user_group, position,
         'Receita Líquida por Variante' AS title, 'R$' AS unit, coalesce(total_net_revenue, 0) AS value FROM p
  UNION ALL
  SELECT experiment_id, 'total_sales', user_group, position, 'Vendas Totais por Variante', 'R$', coalesce(total_sales, 0) FROM p
  UNION ALL
  SELECT experiment_id, 'total_cashback', user_group, position, 'Cashback Total por Variante', 'R$', coalesce(total_cashback, 0) FROM p
  UNION ALL
  SELECT experiment_id, 'total_buyers', user_group, position, 'Compradores Totais por Variante', '', coalesce(total_buyers, 0) FROM p
)
SELECT experiment_id, chart, user_group, position, title, unit, value,
       CASE WHEN unit = '' THEN format('{:,}', CAST(round_even(value, 0) AS BIGINT))
            ELSE unit || ' ' || format('{:,}', CAST(round_even(value, 0) AS BIGINT)) END AS label
FROM c
