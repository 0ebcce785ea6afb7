WITH trials AS (
    SELECT experiment, arm, value, date_trunc('week', observed_at)::DATE AS week,
           if(NOT isnan(alpha), alpha, 0.05) AS alpha
    FROM ab_observations
    JOIN ab_experiments USING (experiment)
    WHERE coalesce(metric_type, 'proportion') = 'proportion' AND arm IN ('control', 'treatment') AND value IN (0, 1)
      AND observed_at IS NOT NULL
), looks AS (
    SELECT experiment, week_start,
           any_value(alpha) / count(*) OVER (PARTITION BY experiment) AS level,
           count(*) FILTER (arm = 'control') AS n_control,
           count(*) FILTER (arm = 'control' AND value = 1) AS conv_control,
           count(*) FILTER (arm = 'treatment') AS n_treatment,
           count(*) FILTER (arm = 'treatment' AND value = 1) AS conv_treatment
    FROM (SELECT DISTINCT experiment, week AS week_start FROM trials)
    JOIN trials USING (experiment)
    WHERE week <= week_start
    GROUP BY experiment, week_start
), tested AS (
    SELECT *,
           (conv_control + conv_treatment) / (n_control + n_treatment) AS pooled,
           conv_treatment / nullif(n_treatment, 0) - conv_control / nullif(n_control, 0) AS lift,
           lift / if(pooled IN (0, 1), 1, sqrt(pooled * (1 - pooled) * (1 / n_control + 1 / n_treatment))) AS z,
           if(abs(z) > 8, 32, z * z / 2) AS x
    FROM looks
)
SELECT experiment,
       (row_number() OVER (PARTITION BY experiment ORDER BY week_start))::INTEGER AS observation,
       week_start, conv_control, n_control, conv_treatment, n_treatment,
       round_even(z, 4) AS statistic,
       -- The two-sided normal tail at x = z² / 2, from the series of the incomplete gamma function.
       round_even(1 - list_sum([exp(-x - lgamma(k + 1.5)) * x ** (k + 0.5) FOR k IN range(150)]), 6) AS p_value,
       round_even(level, 6) AS alpha_corrected,
       coalesce(p_value < level, false) AS significant
FROM tested
