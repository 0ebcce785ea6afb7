WITH segments AS (
    SELECT chain, tx_type, count(*) FILTER (status = 'confirmed') / count(*) AS p1,
           unnest([0.005, 0.01, 0.02, 0.05]::DOUBLE[]) AS e
    FROM chain_transactions
    GROUP BY chain, tx_type
), plans AS (
    -- za and zb are the normal quantiles at 0.975 or 0.95, and at 0.8.
    SELECT *, p1 + e AS p2, (p1 + p2) / 2 AS m, unnest([true, false]) AS two_tailed,
           unnest([1.959963984540054, 1.644853626951472]::DOUBLE[]) AS za, 0.841621233572914::DOUBLE AS zb
    FROM segments
)
SELECT chain, tx_type, e AS mde_absolute, two_tailed, p1 AS baseline_rate,
       round_even(p2, 6) AS expected_treatment_rate,
       CASE WHEN p2 <= 1
            THEN ceil((za * sqrt(2 * m * (1 - m)) + zb * sqrt(p1 * (1 - p1) + p2 * (1 - p2))) ** 2 / e ** 2)::BIGINT
       END AS n_per_variant,
       2 * n_per_variant AS n_total
FROM plans
