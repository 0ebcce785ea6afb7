WITH RECURSIVE plans AS (
    SELECT experiment, baseline_rate AS p1, mde_absolute AS e, p1 + e AS p2, (p1 + p2) / 2 AS m,
           if(NOT isnan(alpha), alpha, 0.05) AS level, 1 - level / if(NOT two_tailed, 1, 2) AS confidence,
           if(NOT isnan(power), power, 0.8) AS sensitivity
    FROM ab_experiments
    WHERE e <> 0 AND p1 BETWEEN 0 AND 1 AND p2 BETWEEN 0 AND 1
      AND level > 0 AND level < 1 AND sensitivity > 0 AND sensitivity < 1
), newton(q, step, z) AS (
    -- Normal quantiles by Newton's method, using the power series of the distribution function.
    SELECT DISTINCT unnest([confidence, sensitivity]), 0, 0::DOUBLE FROM plans
    UNION ALL
    SELECT q, step + 1, z + (q - 0.5) * sqrt(2 * pi()) * exp(z * z / 2)
               - z * sqrt(pi()) / 2 * list_sum([(z * z / 2) ** k / gamma(k + 1.5) FOR k IN range(150)])
    FROM newton
    WHERE step < 30
), sizes AS (
    SELECT experiment,
           ceil((a.z * sqrt(2 * m * (1 - m)) + b.z * sqrt(p1 * (1 - p1) + p2 * (1 - p2))) ** 2 / e ** 2)::BIGINT AS n
    FROM plans
    JOIN newton a ON a.q = confidence AND a.step = 30
    JOIN newton b ON b.q = sensitivity AND b.step = 30
), trials AS (
    SELECT experiment, arm, observed_at, row_number() OVER (PARTITION BY experiment, arm ORDER BY observed_at) AS nth
    FROM ab_observations
    WHERE arm IN ('control', 'treatment') AND NOT isnan(value) AND observed_at IS NOT NULL
)
SELECT experiment,
       n AS n_per_variant,
       count(*) FILTER (arm = 'control') AS n_control,
       count(*) FILTER (arm = 'treatment') AS n_treatment,
       if(least(n_control, n_treatment) >= n, max(observed_at) FILTER (nth = n), NULL) AS reached_at
FROM ab_experiments
LEFT JOIN sizes USING (experiment)
LEFT JOIN trials USING (experiment)
GROUP BY experiment, n
