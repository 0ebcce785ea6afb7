WITH counts AS (
    SELECT e.experiment,
           count(*) FILTER (arm = 'control') AS n_control,
           count(*) FILTER (arm = 'control' AND value = 1) AS conv_control,
           count(*) FILTER (arm = 'treatment') AS n_treatment,
           count(*) FILTER (arm = 'treatment' AND value = 1) AS conv_treatment
    FROM ab_experiments e
    LEFT JOIN ab_observations o ON o.experiment = e.experiment AND value IN (0, 1)
    WHERE coalesce(metric_type, 'proportion') = 'proportion'
    GROUP BY e.experiment
), tested AS (
    SELECT *,
           (conv_control + conv_treatment) / (n_control + n_treatment) AS pooled,
           conv_treatment / nullif(n_treatment, 0) - conv_control / nullif(n_control, 0) AS lift,
           lift / if(pooled IN (0, 1), 1, sqrt(pooled * (1 - pooled) * (1 / n_control + 1 / n_treatment))) AS z,
           if(abs(z) > 8, 32, z * z / 2) AS x,
           if(lift IS NULL, NULL, conv_control / n_control) AS pc,
           if(lift IS NULL, NULL, conv_treatment / n_treatment) AS pt,
           1.96 * sqrt(pc * (1 - pc) / n_control + pt * (1 - pt) / n_treatment) AS margin
    FROM counts
)
SELECT experiment, n_control, n_treatment,
       round_even(pc, 5) AS control_metric,
       round_even(pt, 5) AS treatment_metric,
       round_even(lift::DECIMAL(18, 14), 5)::DOUBLE AS absolute_lift,
       round_even(if(pc = 0, 0, 100 * lift / pc)::DECIMAL(28, 10), 2)::DOUBLE AS relative_lift_pct,
       round_even(z, 4) AS statistic,
       -- The two-sided normal tail at x = z² / 2, from the series of the incomplete gamma function.
       round_even(1 - list_sum([exp(-x - lgamma(k + 1.5)) * x ** (k + 0.5) FOR k IN range(150)]), 6) AS p_value,
       round_even(lift - margin, 5) AS ci_low,
       round_even(lift + margin, 5) AS ci_high
FROM tested
