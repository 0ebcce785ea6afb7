WITH RECURSIVE arms AS (
    SELECT e.experiment, coalesce(metric_type, 'proportion') = 'proportion' AS is_rate,
           if(NOT isnan(alpha), alpha, 0.05) AS level,
           count(value) FILTER (arm = 'control') AS nc, count(value) FILTER (arm = 'treatment') AS nt,
           avg(value) FILTER (arm = 'control') AS mc, avg(value) FILTER (arm = 'treatment') AS mt,
           var_samp(value) FILTER (arm = 'control') / nc AS vc, var_samp(value) FILTER (arm = 'treatment') / nt AS vt
    FROM ab_experiments e
    LEFT JOIN ab_observations o
        ON o.experiment = e.experiment AND NOT isnan(value) AND (value IN (0, 1) OR metric_type <> 'proportion')
    GROUP BY e.experiment, is_rate, level
), tested AS (
    SELECT *, mt - mc AS lift, nullif(sqrt(vc + vt), 0) AS se, lift / se AS t,
           se ** 4 / (vc ** 2 / (nc - 1) + vt ** 2 / (nt - 1)) AS df, atan(abs(t) / sqrt(df)) AS angle,
           -- The two-sided t tail, by Simpson's rule after substituting t = sqrt(df) * tan(angle).
           1 - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * angle / 6000 * list_sum([
               if(i IN (0, 2000), 1, 2 + 2 * (i % 2)) * cos(angle * i / 2000) ** (df - 1) FOR i IN range(2001)
           ]) AS t_tail,
           (mc * nc + mt * nt) / (nc + nt) AS pooled,
           if(is_rate, lift / if(pooled IN (0, 1), 1, sqrt(pooled * (1 - pooled) * (1 / nc + 1 / nt))), NULL) AS z,
           if(abs(z) > 8, 32, z * z / 2) AS x,
           -- The two-sided normal tail at x = z² / 2, from the series of the incomplete gamma function.
           1 - list_sum([exp(-x - lgamma(k + 1.5)) * x ** (k + 0.5) FOR k IN range(150)]) AS z_tail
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
), intervals AS (
    SELECT *, if(is_rate, 5, 4) AS places,
           if(is_rate, 1.96 * sqrt(mc * (1 - mc) / nc + mt * (1 - mt) / nt), se * sqrt(k) * tan(a)) AS margin
    FROM tested
    LEFT JOIN newton ON k = nc + nt - 2 AND step = 12
)
SELECT experiment, if(is_rate, 'proportion', 'continuous') AS metric_type, nc AS n_control, nt AS n_treatment,
       if(nt > 0, round_even(mc, places), NULL) AS control_metric,
       if(nc > 0, round_even(mt, places), NULL) AS treatment_metric,
       if(is_rate, round_even(lift::DECIMAL(18, 14), 5)::DOUBLE, round_even(lift, 4)) AS absolute_lift,
       round_even(if(mc = 0, 0 * lift, 100 * lift / mc)::DECIMAL(28, 10), 2)::DOUBLE AS relative_lift_pct,
       round_even(if(is_rate, z, t), 4) AS statistic,
       round_even(if(is_rate, z_tail, t_tail), 6) AS p_value,
       round_even(lift - margin, places) AS ci_low,
       round_even(lift + margin, places) AS ci_high,
       level AS alpha,
       coalesce(p_value < level, false) AS significant,
       CASE WHEN NOT significant THEN 'HOLD — not significant'
            WHEN absolute_lift > 0 THEN 'DEPLOY treatment variant'
            ELSE 'REJECT — treatment is worse' END AS recommendation
FROM intervals
