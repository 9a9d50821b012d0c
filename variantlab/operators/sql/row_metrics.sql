-- Every feed row with net revenue and the seven per-row ratios.
SELECT *,
       commission - cashback AS net_revenue,
       round_even(CAST(total_sales AS DOUBLE) / nullif(buyers, 0), 2) AS sales_per_buyer,
       round_even(CAST(commission AS DOUBLE) / nullif(buyers, 0), 2) AS commission_per_buyer,
       round_even(CAST(cashback AS DOUBLE) / nullif(buyers, 0), 2) AS cashback_per_buyer,
       round_even(CAST(commission - cashback AS DOUBLE) / nullif(buyers, 0), 2) AS net_revenue_per_buyer,
       round_even(CAST(commission AS DOUBLE) / nullif(CAST(total_sales AS DOUBLE), 0), 4) AS commission_pct,
       round_even(CAST(cashback AS DOUBLE) / nullif(CAST(commission AS DOUBLE), 0), 4) AS cashback_pct,
       round_even(CAST(commission - cashback AS DOUBLE) / nullif(CAST(total_sales AS DOUBLE), 0), 4) AS net_margin
FROM variant_days
