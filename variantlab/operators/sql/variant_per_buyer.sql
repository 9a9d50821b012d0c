-- Ratios of variant totals to total buyers, 2 decimals, half to even.
SELECT experiment_id, user_group,
       round_even(CAST(sum(total_sales) AS DOUBLE) / nullif(sum(buyers), 0), 2) AS sales_per_buyer,
       round_even(CAST(sum(commission) AS DOUBLE) / nullif(sum(buyers), 0), 2) AS commission_per_buyer,
       round_even(CAST(sum(cashback) AS DOUBLE) / nullif(sum(buyers), 0), 2) AS cashback_per_buyer,
       round_even(CAST(sum(commission - cashback) AS DOUBLE) / nullif(sum(buyers), 0), 2) AS net_revenue_per_buyer
FROM variant_days
WHERE user_group IS NOT NULL
GROUP BY experiment_id, user_group
