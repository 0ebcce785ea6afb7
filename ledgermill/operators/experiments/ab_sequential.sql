WITH looks AS (
    SELECT *, 0.05::DOUBLE / count(*) OVER (PARTITION BY experiment) AS level FROM (SELECT DISTINCT * FROM ab_looks)
), tested AS (
    SELECT experiment, observation,
           (conv_control + conv_treatment) / (n_control + n_treatment) AS pooled,
           conv_treatment / nullif(n_treatment, 0) - conv_control / nullif(n_control, 0) AS lift,
           lift / if(pooled IN (0, 1), 1, sqrt(pooled * (1 - pooled) * (1 / n_control + 1 / n_treatment))) AS z,
           if(abs(z) > 8, 32, z * z / 2) AS x
    FROM looks
    WHERE n_control > 0 AND n_treatment > 0
      AND conv_control BETWEEN 0 AND n_control AND conv_treatment BETWEEN 0 AND n_treatment
)
SELECT experiment, observation,
       round_even(lift::DECIMAL(18, 14), 5)::DOUBLE AS absolute_lift,
       round_even(z, 4) AS statistic,
       -- The two-sided normal tail at x = z² / 2, from the series of the incomplete gamma function.
       round_even(1 - list_sum([exp(-x - lgamma(k + 1.5)) * x ** (k + 0.5) FOR k IN range(150)]), 6) AS p_value,
       round_even(level, 6) AS alpha_corrected,
       coalesce(p_value < level, false) AS significant,
       CASE WHEN NOT significant THEN 'HOLD — not significant'
            WHEN absolute_lift > 0 THEN 'DEPLOY treatment variant'
            ELSE 'REJECT — treatment is worse' END AS recommendation
FROM looks
LEFT JOIN tested USING (experiment, observation)
