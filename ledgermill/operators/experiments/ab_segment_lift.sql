WITH counts AS (
    SELECT experiment, segment, coalesce(any_value(alpha) FILTER (NOT isnan(alpha)), 0.05) AS level,
           count(*) FILTER (arm = 'control') AS n_control,
           count(*) FILTER (arm = 'control' AND value = 1) AS conv_control,
           count(*) FILTER (arm = 'treatment') AS n_treatment,
           count(*) FILTER (arm = 'treatment' AND value = 1) AS conv_treatment
    FROM ab_observations
    JOIN ab_experiments USING (experiment)
    WHERE coalesce(metric_type, 'proportion') = 'proportion' AND arm IN ('control', 'treatment') AND value IN (0, 1)
    GROUP BY experiment, segment
), tested AS (
    SELECT *,
           (conv_control + conv_treatment) / (n_control + n_treatment) AS pooled,
           conv_treatment / nullif(n_treatment, 0) - conv_control / nullif(n_control, 0) AS lift,
           lift / if(pooled IN (0, 1), 1, sqrt(pooled * (1 - pooled) * (1 / n_control + 1 / n_treatment))) AS z,
           if(abs(z) > 8, 32, z * z / 2) AS x,
           -- The two-sided normal tail at x = z² / 2, from the series of the incomplete gamma function.
           round_even(1 - list_sum([exp(-x - lgamma(k + 1.5)) * x ** (k + 0.5) FOR k IN range(150)]), 6) AS p_value
    FROM counts
)
SELECT experiment, segment, n_control, n_treatment,
       round_even(lift::DECIMAL(18, 14), 5)::DOUBLE AS absolute_lift,
       round_even(z, 4) AS statistic,
       p_value,
       coalesce(p_value < level / count(*) OVER (PARTITION BY experiment), false) AS significant
FROM tested
