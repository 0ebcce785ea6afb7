WITH last_looks AS (
    SELECT *
    FROM ab_looks
    WHERE n_control > 0 AND n_treatment > 0
      AND conv_control BETWEEN 0 AND n_control AND conv_treatment BETWEEN 0 AND n_treatment
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY observation DESC) = 1
), tested AS (
    SELECT experiment, observation,
           (conv_control + conv_treatment) / (n_control + n_treatment) AS pooled,
           conv_treatment / nullif(n_treatment, 0) - conv_control / nullif(n_control, 0) AS lift,
           lift / if(pooled IN (0, 1), 1, sqrt(pooled * (1 - pooled) * (1 / n_control + 1 / n_treatment))) AS z,
           if(abs(z) > 8, 32, z * z / 2) AS x,
           -- The two-sided normal tail at x = z² / 2, from the series of the incomplete gamma function.
           round_even(1 - list_sum([exp(-x - lgamma(k + 1.5)) * x ** (k + 0.5) FOR k IN range(150)]), 6) AS p_value
    FROM last_looks
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY p_value) AS j, count(*) OVER () AS m FROM tested
)
SELECT experiment, observation,
       round_even(lift::DECIMAL(18, 14), 5)::DOUBLE AS absolute_lift,
       p_value,
       min(m * p_value / j) OVER (ORDER BY j DESC) AS q_value,
       CASE WHEN NOT q_value < 0.05 THEN 'HOLD — not significant'
            WHEN absolute_lift > 0 THEN 'DEPLOY treatment variant'
            ELSE 'REJECT — treatment is worse' END AS recommendation
FROM ranked
