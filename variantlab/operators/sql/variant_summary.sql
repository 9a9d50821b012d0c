-- Per experiment and variant: totals, means of non-null values, sample
-- deviations and the count of rows with buyers.
SELECT experiment_id, user_group,
       CAST(sum(buyers) AS BIGINT) AS total_buyers,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(commission) AS DECIMAL(28,2)) AS total_commission,
       CAST(sum(cashback) AS DECIMAL(28,2)) AS total_cashback,
       CAST(sum(commission - cashback) AS DECIMAL(29,2)) AS total_net_revenue,
       avg(CAST(buyers AS DOUBLE)) AS avg_daily_buyers,
       CAST(sum(total_sales) AS DOUBLE) / count(total_sales) AS avg_daily_sales,
       CAST(sum(commission) AS DOUBLE) / count(commission) AS avg_daily_commission,
       CAST(sum(cashback) AS DOUBLE) / count(cashback) AS avg_daily_cashback,
       CAST(sum(commission - cashback) AS DOUBLE) / count(commission - cashback) AS avg_daily_net_revenue,
       stddev_samp(CAST(buyers AS DOUBLE)) AS std_buyers,
       stddev_samp(CAST(total_sales AS DOUBLE)) AS std_sales,
       stddev_samp(CAST(commission AS DOUBLE)) AS std_commission,
       stddev_samp(CAST(cashback AS DOUBLE)) AS std_cashback,
       stddev_samp(CAST(commission - cashback AS DOUBLE)) AS std_net_revenue,
       count(buyers) AS experiment_days
FROM variant_days
WHERE user_group IS NOT NULL
GROUP BY experiment_id, user_group
