WITH payments AS (
    SELECT from_address, date_trunc('week', timestamp)::DATE AS week,
           min(week) OVER (PARTITION BY from_address) AS first_week,
           coalesce(TRY_CAST(amount_usd AS DECIMAL(24, 6)), 0) AS amount
    FROM chain_transactions
    WHERE status = 'confirmed' AND timestamp IS NOT NULL AND from_address IS NOT NULL
), ages AS (
    SELECT first_week AS cohort_week, count(DISTINCT from_address) AS cohort_users,
           unnest(generate_series(0, ((SELECT max(week) FROM payments) - first_week) // 7))::INTEGER AS weeks_since
    FROM payments
    GROUP BY first_week
), cells AS (
    SELECT cohort_week, weeks_since, cohort_users,
           count(DISTINCT from_address) AS active_users, coalesce(sum(amount), 0) AS volume
    FROM ages
    LEFT JOIN payments ON first_week = cohort_week AND week = cohort_week + 7 * weeks_since
    GROUP BY ALL
)
SELECT cohort_week, weeks_since, cohort_users, active_users,
       100 * active_users / cohort_users AS retention_pct,
       volume::DOUBLE AS volume_usd,
       sum(volume) OVER (PARTITION BY cohort_week ORDER BY weeks_since) / cohort_users AS cumulative_ltv_usd
FROM cells
