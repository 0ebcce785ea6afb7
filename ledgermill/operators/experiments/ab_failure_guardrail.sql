WITH members AS (
    SELECT experiment, from_address, min(arm) AS arm, min(assigned_at) AS start
    FROM ab_assignments
    WHERE from_address IS NOT NULL AND arm IN ('control', 'treatment')
    GROUP BY experiment, from_address
    HAVING count(DISTINCT arm) = 1
), wallets AS (
    SELECT experiment, arm, count(timestamp) AS t, count(*) FILTER (status = 'failed') AS f
    FROM members m
    LEFT JOIN chain_transactions c
        ON c.from_address = m.from_address AND timestamp >= start AND timestamp < start + INTERVAL 14 DAY
    GROUP BY experiment, arm, m.from_address
), arms AS (
    SELECT experiment, arm, rate, sum(t)::BIGINT AS txns,
           count(*) * sum((f - rate * t) ** 2) / ((count(*) - 1) * sum(t) ** 2) AS v
    FROM (SELECT *, sum(f) OVER a / sum(t) OVER a AS rate FROM wallets WINDOW a AS (PARTITION BY experiment, arm))
    GROUP BY experiment, arm, rate
    HAVING count(*) > 1 AND txns > 0
), tested AS (
    SELECT experiment, c.txns AS control_txns, t.txns AS treatment_txns,
           c.rate AS control_failure_rate, t.rate AS treatment_failure_rate,
           (t.rate - c.rate) / nullif(sqrt(c.v + t.v), 0) AS z,
           if(abs(z) > 8, 32, z * z / 2) AS x
    FROM arms c
    JOIN arms t USING (experiment)
    WHERE c.arm = 'control' AND t.arm = 'treatment'
)
SELECT * EXCLUDE (z, x),
       round_even(z, 4) AS statistic,
       -- The two-sided normal tail at x = z² / 2, from the series of the incomplete gamma function.
       round_even(1 - list_sum([exp(-x - lgamma(k + 1.5)) * x ** (k + 0.5) FOR k IN range(150)]), 6) AS p_value
FROM tested
