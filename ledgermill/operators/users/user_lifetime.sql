WITH payments AS (
    SELECT from_address, timestamp::DATE AS day, status = 'confirmed' AS confirmed,
           TRY_CAST(amount_usd AS DECIMAL(24, 6)) AS amount
    FROM chain_transactions
    WHERE from_address IS NOT NULL
)
SELECT from_address,
       min(day) FILTER (confirmed) AS cohort_date,
       max(day) FILTER (confirmed) AS last_date,
       count(*) FILTER (confirmed) AS total_txns,
       (sum(amount) FILTER (confirmed))::DOUBLE AS lifetime_volume_usd,
       count(amount) AS txn_count,
       coalesce(sum(amount), 0)::DOUBLE AS total_volume_usd,
       count(DISTINCT day) AS active_days
FROM payments
GROUP BY ALL
