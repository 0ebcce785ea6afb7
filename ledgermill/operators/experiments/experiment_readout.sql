WITH members AS (
    SELECT experiment, from_address, min(arm) AS arm, min(assigned_at) AS start
    FROM ab_assignments
    WHERE from_address IS NOT NULL AND arm IN ('control', 'treatment')
    GROUP BY experiment, from_address
    HAVING count(DISTINCT arm) = 1
), outcomes AS (
    SELECT experiment, arm,
           count(*) FILTER (timestamp < start) > 0 AS paid_before, count(*) FILTER (timestamp >= start) > 0 AS converted
    FROM members m
    LEFT JOIN chain_transactions c
        ON c.from_address = m.from_address AND status = 'confirmed'
       AND timestamp >= start - INTERVAL 14 DAY AND timestamp < start + INTERVAL 14 DAY
    GROUP BY experiment, arm, m.from_address
), counts AS (
    SELECT experiment, count(*) AS n, count(*) FILTER (paid_before) / count(*) AS p1,
           count(*) FILTER (arm = 'control') AS nc, count(*) FILTER (arm = 'control' AND converted) AS hc,
           count(*) FILTER (arm = 'treatment') AS nt, count(*) FILTER (arm = 'treatment' AND converted) AS ht,
           coalesce(any_value(treatment_share) FILTER (treatment_share > 0 AND treatment_share < 1), 0.5) AS s
    FROM outcomes
    LEFT JOIN ab_experiments USING (experiment)
    GROUP BY experiment
), measured AS (
    SELECT *, p1 + 0.05 AS p2, (p1 + p2) / 2 AS m,
           -- The standard normal quantiles at 0.975 and 0.8.
           1.959963984540054 * sqrt(greatest(2 * m * (1 - m), 0))
               + 0.8416212335729143 * sqrt(greatest(p1 * (1 - p1) + p2 * (1 - p2), 0)) AS separation,
           (nt - n * s) / sqrt(n * s * (1 - s)) AS split_z,
           (hc + ht) / n AS pooled,
           ht / nullif(nt, 0) - hc / nullif(nc, 0) AS lift,
           lift / if(pooled IN (0, 1), 1, sqrt(pooled * (1 - pooled) * (1 / nc + 1 / nt))) AS z,
           if(lift IS NULL, NULL, hc / nc) AS pc,
           if(lift IS NULL, NULL, ht / nt) AS pt,
           1.96 * sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) AS margin,
           if(abs(z) > 8, 32, z * z / 2) AS x,
           if(abs(split_z) > 8, 32, split_z * split_z / 2) AS y
    FROM counts
), tested AS (
    -- The two-sided normal tail at z² / 2, from the series of the incomplete gamma function.
    SELECT *,
           round_even(1 - list_sum([exp(-x - lgamma(k + 1.5)) * x ** (k + 0.5) FOR k IN range(150)]), 6) AS p_value,
           round_even(1 - list_sum([exp(-y - lgamma(k + 1.5)) * y ** (k + 0.5) FOR k IN range(150)]), 6) AS split_p
    FROM measured
)
SELECT experiment, p1 AS baseline_rate,
       if(p2 <= 1, ceil(separation ** 2 / 0.05 ** 2), NULL)::BIGINT AS n_per_variant,
       nc AS n_control, nt AS n_treatment,
       coalesce(least(nc, nt) >= n_per_variant, false) AS size_reached,
       split_p < 0.001 AS mismatch,
       round_even(pc::DECIMAL(18, 14), 5)::DOUBLE AS control_metric,
       round_even(pt::DECIMAL(18, 14), 5)::DOUBLE AS treatment_metric,
       round_even(lift::DECIMAL(18, 14), 5)::DOUBLE AS absolute_lift,
       round_even(if(pc = 0, 0, 100 * lift / pc)::DECIMAL(28, 10), 2)::DOUBLE AS relative_lift_pct,
       p_value,
       round_even(lift - margin, 5) AS ci_low,
       round_even(lift + margin, 5) AS ci_high,
       CASE WHEN p_value < 0.05 AND absolute_lift > 0 THEN 'DEPLOY treatment variant'
            WHEN p_value < 0.05 THEN 'REJECT — treatment is worse'
            ELSE 'HOLD — not significant' END AS recommendation
FROM tested
