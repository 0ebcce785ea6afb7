WITH wallets AS (
    SELECT experiment, bool_or(arm = 'control') AS c, bool_or(arm = 'treatment') AS t
    FROM ab_assignments
    WHERE from_address IS NOT NULL AND arm IN ('control', 'treatment')
    GROUP BY experiment, from_address
), tested AS (
    SELECT experiment,
           count(*) FILTER (NOT t) AS n_control, count(*) FILTER (NOT c) AS n_treatment,
           count(*) FILTER (c AND t) AS n_both, nullif(n_control + n_treatment, 0) AS n,
           coalesce(any_value(treatment_share) FILTER (treatment_share > 0 AND treatment_share < 1), 0.5) AS s,
           (n_treatment - n * s) / sqrt(n * s * (1 - s)) AS z,
           if(abs(z) > 8, 32, z * z / 2) AS x
    FROM wallets
    LEFT JOIN ab_experiments USING (experiment)
    GROUP BY experiment
)
SELECT experiment, n_control, n_treatment, n_both, s AS planned_share,
       round_even(z * z, 4) AS chi_square,
       -- The two-sided normal tail at x = z² / 2, from the series of the incomplete gamma function.
       round_even(1 - list_sum([exp(-x - lgamma(k + 1.5)) * x ** (k + 0.5) FOR k IN range(150)]), 6) AS p_value,
       coalesce(p_value < 0.001, false) AS mismatch
FROM tested
