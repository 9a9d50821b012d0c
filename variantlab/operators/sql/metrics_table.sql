-- Fourteen report metrics per variant of every valid feed experiment, with
-- their display text.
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
         CAST(sum(buyers) AS DOUBLE) AS total_buyers,
         CAST(sum(total_sales) AS DOUBLE) AS total_sales,
         CAST(sum(commission) AS DOUBLE) AS total_commission,
         CAST(sum(cashback) AS DOUBLE) AS total_cashback,
         CAST(sum(commission - cashback) AS DOUBLE) AS total_net_revenue,
         CAST(sum(buyers) AS DOUBLE) / count(buyers) AS avg_daily_buyers,
         CAST(sum(total_sales) AS DOUBLE) / count(total_sales) AS avg_daily_sales,
         CAST(sum(commission - cashback) AS DOUBLE) / count(commission - cashback) AS avg_daily_net_revenue,
         round_even(CAST(sum(total_sales) AS DOUBLE) / nullif(sum(buyers), 0), 2) AS sales_per_buyer,
         round_even(CAST(sum(commission - cashback) AS DOUBLE) / nullif(sum(buyers), 0), 2) AS net_revenue_per_buyer,
         round_even(CAST(sum(commission) AS DOUBLE) / nullif(CAST(sum(total_sales) AS DOUBLE), 0), 4) AS commission_rate,
         round_even(CAST(sum(cashback) AS DOUBLE) / nullif(CAST(sum(total_sales) AS DOUBLE), 0), 4) AS cashback_rate,
         round_even(CAST(sum(commission - cashback) AS DOUBLE) / nullif(CAST(sum(total_sales) AS DOUBLE), 0), 4) AS net_margin,
         CAST(count(buyers) AS DOUBLE) AS experiment_days
  FROM variant_days
  WHERE experiment_id IN (SELECT experiment_id FROM checks) AND user_group IS NOT NULL
  GROUP BY experiment_id, user_group
), m(position, metric, kind) AS (
  VALUES (1, 'total_buyers', 'count'), (2, 'total_sales', 'money'), (3, 'total_commission', 'money'),
         (4, 'total_cashback', 'money'), (5, 'total_net_revenue', 'money'), (6, 'avg_daily_buyers', 'one_decimal'),
         (7, 'avg_daily_sales', 'money'), (8, 'avg_daily_net_revenue', 'money'), (9, 'sales_per_buyer', 'money'),
         (10, 'net_revenue_per_buyer', 'money'), (11, 'commission_rate', 'percent'), (12, 'cashback_rate', 'percent'),
         (13, 'net_margin', 'percent'), (14, 'experiment_days', 'count')
), v AS (
  SELECT s.experiment_id, s.user_group, CAST(m.position AS INTEGER) AS position, m.metric, m.kind,
         CASE m.metric
           WHEN 'total_buyers' THEN total_buyers WHEN 'total_sales' THEN total_sales
           WHEN 'total_commission' THEN total_commission WHEN 'total_cashback' THEN total_cashback
           WHEN 'total_net_revenue' THEN total_net_revenue WHEN 'avg_daily_buyers' THEN avg_daily_buyers
           WHEN 'avg_daily_sales' THEN avg_daily_sales WHEN 'avg_daily_net_revenue' THEN avg_daily_net_revenue
           WHEN 'sales_per_buyer' THEN sales_per_buyer WHEN 'net_revenue_per_buyer' THEN net_revenue_per_buyer
           WHEN 'commission_rate' THEN commission_rate WHEN 'cashback_rate' THEN cashback_rate
           WHEN 'net_margin' THEN net_margin ELSE experiment_days END AS value
  FROM s CROSS JOIN m
)
SELECT experiment_id, user_group, position, metric, value,
       coalesce(CASE kind
         WHEN 'money' THEN 'R$ ' || format('{:,.2f}', round_even(value, 2) + 0.0)
         WHEN 'percent' THEN format('{:.2f}', round_even(value * 100, 2) + 0.0) || '%'
         WHEN 'one_decimal' THEN format('{:,.1f}', round_even(value, 1) + 0.0)
         ELSE format('{:,.0f}', round_even(value, 0) + 0.0) END, '') AS formatted
FROM v
