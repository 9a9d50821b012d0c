-- Pooled-deviation effect size of every pair of variants (a before b by code point).
WITH s AS (
  SELECT experiment_id, user_group, count(*) AS n,
         CAST(sum(commission - cashback) AS DOUBLE) / count(*) AS mean,
         var_samp(CAST(commission - cashback AS DOUBLE)) AS v
  FROM variant_days
  WHERE user_group IS NOT NULL AND commission IS NOT NULL AND cashback IS NOT NULL
  GROUP BY experiment_id, user_group
), p AS (
  SELECT a.experiment_id, a.user_group AS group_a, b.user_group AS group_b,
         a.n AS na, b.n AS nb, a.mean AS ma, b.mean AS mb, a.v AS va, b.v AS vb
  FROM s a JOIN s b ON a.experiment_id = b.experiment_id AND a.user_group < b.user_group
), r AS (
  SELECT experiment_id, group_a, group_b,
         CASE WHEN na + nb < 3 OR va IS NULL OR vb IS NULL THEN NULL
              WHEN ((na - 1) * va + (nb - 1) * vb) = 0 THEN 0.0
              ELSE (ma - mb) / sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)) END AS raw
  FROM p
)
SELECT experiment_id, group_a, group_b, round_even(raw, 4) + 0.0 AS d,
       CASE WHEN abs(raw) >= 0.8 THEN 'large' WHEN abs(raw) >= 0.5 THEN 'medium'
            WHEN abs(raw) >= 0.2 THEN 'small' ELSE 'negligible' END AS magnitude
FROM r
