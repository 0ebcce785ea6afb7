WITH RECURSIVE arms AS (
    SELECT e.experiment,
           count(value) FILTER (arm = 'control') AS nc, count(value) FILTER (arm = 'treatment') AS nt,
           avg(value) FILTER (arm = 'control') AS mc, avg(value) FILTER (arm = 'treatment') AS mt,
           var_samp(value) FILTER (arm = 'control') / nc AS vc, var_samp(value) FILTER (arm = 'treatment') / nt AS vt
    FROM ab_experiments e
    LEFT JOIN ab_observations o ON o.experiment = e.experiment AND NOT isnan(value)
    WHERE metric_type = 'continuous'
    GROUP BY e.experiment
), tested AS (
    SELECT *, mt - mc AS lift, nullif(sqrt(vc + vt), 0) AS se, lift / se AS t,
           se ** 4 / (vc ** 2 / (nc - 1) + vt ** 2 / (nt - 1)) AS df, atan(abs(t) / sqrt(df)) AS angle,
           -- The two-sided t tail, by Simpson's rule after substituting t = sqrt(df) * tan(angle).
           1 - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * angle / 6000 * list_sum([
               if(i IN (0, 2000), 1, 2 + 2 * (i % 2)) * cos(angle * i / 2000) ** (df - 1) FOR i IN range(2001)
           ]) AS t_tail
    FROM arms
), newton(k, step, a) AS (
    -- The angle below which 95% of Student's t with k degrees of freedom lies.
    SELECT DISTINCT nc + nt - 2, 0, 0::DOUBLE FROM arms WHERE nc > 1 AND nt > 1
    UNION ALL
    SELECT k, step + 1, a + (
               0.95 - 2 * exp(lgamma((k + 1) / 2) - lgamma(k / 2)) / sqrt(pi()) * a / 6000 * list_sum([
                   if(i IN (0, 2000), 1, 2 + 2 * (i % 2)) * cos(a * i / 2000) ** (k - 1) FOR i IN range(2001)
               ])
           ) / (2 * exp(lgamma((k + 1) / 2) - lgamma(k / 2)) / sqrt(pi()) * cos(a) ** (k - 1))
    FROM newton
    WHERE step < 12
)
SELECT experiment, nc AS n_control, nt AS n_treatment,
       if(nt > 0, round_even(mc, 4), NULL) AS control_metric,
       if(nc > 0, round_even(mt, 4), NULL) AS treatment_metric,
       round_even(lift, 4) AS absolute_lift,
       round_even(if(mc = 0, 0 * lift, 100 * lift / mc), 2) AS relative_lift_pct,
       round_even(t, 4) AS statistic,
       round_even(t_tail, 6) AS p_value,
       round_even(lift - se * sqrt(k) * tan(a), 4) AS ci_low,
       round_even(lift + se * sqrt(k) * tan(a), 4) AS ci_high
FROM tested
LEFT JOIN newton ON k = nc + nt - 2 AND step = 12
