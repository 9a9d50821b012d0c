-- Validation verdict per feed experiment.
WITH rows_ AS (
  SELECT experiment_id, date, user_group, partner, buyers, commission, cashback, total_sales, count(*) AS copies
  FROM variant_days
  GROUP BY ALL
), m AS (
  SELECT experiment_id,
         bool_or(date IS NULL OR user_group IS NULL OR partner IS NULL OR buyers IS NULL OR commission IS NULL
                 OR cashback IS NULL OR total_sales IS NULL) AS has_nulls,
         count(DISTINCT user_group) AS n_groups,
         count(DISTINCT partner) AS n_partners,
         coalesce(bool_or(buyers < 0), false) AS neg_buyers,
         coalesce(bool_or(commission < 0 OR cashback < 0 OR total_sales < 0), false) AS neg_money,
         CAST(sum(copies - 1) AS BIGINT) AS n_duplicates
  FROM rows_
  GROUP BY experiment_id
), e AS (
  SELECT experiment_id, n_duplicates,
         list_filter([CASE WHEN has_nulls THEN 'nulls' END,
                      CASE WHEN n_groups < 2 THEN 'min_groups' END,
                      CASE WHEN n_partners <> 1 THEN 'single_partner' END,
                      CASE WHEN neg_buyers THEN 'negative_buyers' END,
                      CASE WHEN neg_money THEN 'negative_money' END], lambda x: x IS NOT NULL) AS errors
  FROM m
)
SELECT experiment_id, len(errors) = 0 AS is_valid, errors,
       CASE WHEN n_duplicates > 0 THEN ['duplicates'] ELSE CAST([] AS VARCHAR[]) END AS warnings,
       n_duplicates
FROM e
