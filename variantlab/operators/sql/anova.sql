-- One-way ANOVA of net revenue per experiment; the upper F tail is the
-- regularised incomplete beta I(d2/(d2+d1 F); d2/2, d1/2), evaluated with
-- Lentz's continued fraction in a recursive CTE.
WITH RECURSIVE s AS (
  SELECT experiment_id, user_group, count(*) AS n,
         CAST(sum(commission - cashback) AS DOUBLE) / count(*) AS mean,
         coalesce(var_samp(CAST(commission - cashback AS DOUBLE)), 0) AS v
  FROM variant_days
  WHERE user_group IS NOT NULL AND commission IS NOT NULL AND cashback IS NOT NULL
  GROUP BY experiment_id, user_group
), g AS (
  SELECT *, sum(n * mean) OVER (PARTITION BY experiment_id) / sum(n) OVER (PARTITION BY experiment_id) AS grand
  FROM s
), e AS (
  SELECT experiment_id, CAST(count(*) AS INTEGER) AS n_groups, sum(n) AS big_n,
         sum(n * (mean - grand) * (mean - grand)) AS ssb, sum((n - 1) * v) AS ssw
  FROM g
  GROUP BY experiment_id
  HAVING count(*) >= 2
), f AS (
  SELECT experiment_id, n_groups,
         CASE WHEN big_n - n_groups > 0 AND ssw > 0
              THEN (ssb / (n_groups - 1)) / (ssw / (big_n - n_groups)) END AS statistic,
         CAST(n_groups - 1 AS INTEGER) AS df1, CAST(big_n - n_groups AS BIGINT) AS df2
  FROM e
), x AS (
  SELECT *, df2 / (df2 + df1 * statistic) AS x, df2 / 2 AS a, df1 / 2 AS b FROM f
), params AS (
  -- Continued fraction of the regularised incomplete beta, on the side of
  -- (a+1)/(a+b+2) where it converges; the other side by I(x;a,b) = 1 - I(1-x;b,a).
  SELECT row_number() OVER () AS id, *,
         x > (a + 1) / (a + b + 2) AS flip,
         CASE WHEN x > (a + 1) / (a + b + 2) THEN b ELSE a END AS ca,
         CASE WHEN x > (a + 1) / (a + b + 2) THEN a ELSE b END AS cb,
         CASE WHEN x > (a + 1) / (a + b + 2) THEN 1 - x ELSE x END AS cx
  FROM x
  WHERE x > 0 AND x < 1
), cf(id, i, f, c, d) AS (
  SELECT id, 0, 1.0::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE FROM params
  UNION ALL
  SELECT cf.id, cf.i + 1,
         cf.f * (CASE WHEN abs(1 + n.num / cf.c) < 1e-300 THEN 1e-300 ELSE 1 + n.num / cf.c END)
              * (1 / (CASE WHEN abs(1 + n.num * cf.d) < 1e-300 THEN 1e-300 ELSE 1 + n.num * cf.d END)),
         CASE WHEN abs(1 + n.num / cf.c) < 1e-300 THEN 1e-300 ELSE 1 + n.num / cf.c END,
         1 / (CASE WHEN abs(1 + n.num * cf.d) < 1e-300 THEN 1e-300 ELSE 1 + n.num * cf.d END)
  FROM cf
  JOIN params p ON p.id = cf.id
  CROSS JOIN LATERAL (
    SELECT CASE WHEN cf.i = 0 THEN 1.0
                WHEN cf.i % 2 = 0 THEN (cf.i // 2) * (p.cb - cf.i // 2) * p.cx
                                       / ((p.ca + 2 * (cf.i // 2) - 1) * (p.ca + 2 * (cf.i // 2)))
                ELSE -((p.ca + cf.i // 2) * (p.ca + p.cb + cf.i // 2) * p.cx)
                     / ((p.ca + 2 * (cf.i // 2)) * (p.ca + 2 * (cf.i // 2) + 1)) END AS num
  ) n
  WHERE cf.i < 2000
), beta AS (
  SELECT p.*, exp(lgamma(p.ca + p.cb) - lgamma(p.ca) - lgamma(p.cb) + p.ca * ln(p.cx) + p.cb * ln(1 - p.cx)) / p.ca
              * (cf.f - 1) AS ib
  FROM params p JOIN cf ON cf.id = p.id AND cf.i = 2000
), pv AS (
  SELECT x.experiment_id, x.n_groups, x.statistic, x.df1, x.df2,
         CASE WHEN x.x IS NULL THEN NULL
              WHEN x.x >= 1 THEN 1.0
              WHEN x.x <= 0 THEN 0.0
              WHEN b.flip THEN 1 - b.ib
              ELSE b.ib END AS p_value
  FROM x LEFT JOIN beta b USING (experiment_id)
)
SELECT experiment_id, n_groups, statistic, df1, df2, p_value, coalesce(p_value < 0.05, false) AS significant
FROM pv
