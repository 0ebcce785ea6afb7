WITH members AS (
    SELECT experiment, from_address, min(arm) AS arm, min(assigned_at) AS start
    FROM ab_assignments
    WHERE from_address IS NOT NULL AND arm IN ('control', 'treatment')
    GROUP BY experiment, from_address
    HAVING count(DISTINCT arm) = 1
), outcomes AS (
    SELECT experiment, arm, unnest([true, false]) AS is_rate,
           unnest([sign(count(timestamp)), coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))), 0)::DOUBLE]) AS value
    FROM members m
    LEFT JOIN chain_transactions c
        ON c.from_address = m.from_address AND status = 'confirmed'
       AND timestamp >= start AND timestamp < start + INTERVAL 14 DAY
    GROUP BY experiment, arm, m.from_address
), arms AS (
    SELECT experiment, is_rate,
           count(value) FILTER (arm = 'control') AS nc, count(value) FILTER (arm = 'treatment') AS nt,
           avg(value) FILTER (arm = 'control') AS mc, avg(value) FILTER (arm = 'treatment') AS mt,
           var_samp(value) FILTER (arm = 'control') / nc AS vc, var_samp(value) FILTER (arm = 'treatment') / nt AS vt
    FROM outcomes
    GROUP BY experiment, is_rate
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
)
SELECT experiment, if(is_rate, 'conversion', 'volume') AS metric, nc AS n_control, nt AS n_treatment,
       mc AS control_metric, mt AS treatment_metric,
       round_even(if(is_rate, z, t), 4) AS statistic,
       round_even(if(is_rate, z_tail, t_tail), 6) AS p_value
FROM tested
