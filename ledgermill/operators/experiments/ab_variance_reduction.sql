WITH members AS (
    SELECT experiment, from_address, min(arm) AS arm, min(assigned_at) AS start
    FROM ab_assignments
    WHERE from_address IS NOT NULL AND arm IN ('control', 'treatment')
    GROUP BY experiment, from_address
    HAVING count(DISTINCT arm) = 1
), wallets AS (
    SELECT experiment, arm,
           coalesce(sum(amount_usd) FILTER (timestamp < start), 0) AS x,
           coalesce(sum(amount_usd) FILTER (timestamp >= start), 0) AS y
    FROM members m
    LEFT JOIN chain_transactions c
        ON c.from_address = m.from_address AND status = 'confirmed' AND NOT isnan(amount_usd)
       AND timestamp >= start - INTERVAL 14 DAY AND timestamp < start + INTERVAL 14 DAY
    GROUP BY experiment, arm, m.from_address
), slopes AS (
    SELECT experiment, if(min(x) = max(x), 0, covar_samp(x, y) / var_samp(x)) AS theta FROM wallets GROUP BY ALL
), arms AS (
    SELECT experiment, arm, theta, count(*) AS n, avg(y) AS raw, var_samp(y) / n AS raw_noise,
           avg(y - theta * x) AS adjusted, var_samp(y - theta * x) / n AS adjusted_noise
    FROM wallets
    JOIN slopes USING (experiment)
    GROUP BY experiment, arm, theta
    HAVING n > 1
)
SELECT experiment, c.n AS n_control, t.n AS n_treatment, c.theta,
       t.raw - c.raw AS raw_lift,
       t.adjusted - c.adjusted AS adjusted_lift,
       sqrt(c.raw_noise + t.raw_noise) AS raw_std_error,
       sqrt(c.adjusted_noise + t.adjusted_noise) AS adjusted_std_error
FROM arms c
JOIN arms t USING (experiment)
WHERE c.arm = 'control' AND t.arm = 'treatment'
