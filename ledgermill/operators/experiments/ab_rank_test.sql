WITH ranked AS (
    SELECT experiment, arm, count(*) OVER (PARTITION BY experiment, value) AS t,
           rank() OVER (PARTITION BY experiment ORDER BY value) + (t - 1) / 2 AS mid_rank
    FROM ab_observations
    JOIN ab_experiments USING (experiment)
    WHERE metric_type = 'continuous' AND arm IN ('control', 'treatment') AND NOT isnan(value)
), tested AS (
    SELECT experiment, count(*) AS n,
           count(*) FILTER (arm = 'control') AS nc,
           count(*) FILTER (arm = 'treatment') AS nt,
           sum(mid_rank) FILTER (arm = 'treatment') - nt * (nt + 1) / 2 AS u,
           if(max(t) < n, (u - nc * nt / 2) / sqrt(nc * nt / 12 * (n + 1 - sum(t * t - 1) / (n * (n - 1)))), NULL) AS z,
           if(abs(z) > 8, 32, z * z / 2) AS x
    FROM ranked
    GROUP BY experiment
    HAVING nc > 0 AND nt > 0
)
SELECT experiment, nc AS n_control, nt AS n_treatment, u AS u_statistic, u / (nc * nt) AS win_probability,
       round_even(z, 4) AS statistic,
       -- The two-sided normal tail at x = z² / 2, from the series of the incomplete gamma function.
       round_even(1 - list_sum([exp(-x - lgamma(k + 1.5)) * x ** (k + 0.5) FOR k IN range(150)]), 6) AS p_value
FROM tested
