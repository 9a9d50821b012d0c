-- Commission rate, cashback rate and net margin over total sales, 4 decimals.
SELECT experiment_id, user_group,
       round_even(CAST(sum(commission) AS DOUBLE) / nullif(CAST(sum(total_sales) AS DOUBLE), 0), 4) AS commission_rate,
       round_even(CAST(sum(cashback) AS DOUBLE) / nullif(CAST(sum(total_sales) AS DOUBLE), 0), 4) AS cashback_rate,
       round_even(CAST(sum(commission - cashback) AS DOUBLE) / nullif(CAST(sum(total_sales) AS DOUBLE), 0), 4) AS net_margin
FROM variant_days
WHERE user_group IS NOT NULL
GROUP BY experiment_id, user_group
