WITH senders AS (
    SELECT min(timestamp)::DATE AS cohort_date, count(*) AS txns,
           sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))) AS volume
    FROM chain_transactions
    WHERE status = 'confirmed'
    GROUP BY from_address
)
SELECT cohort_date,
       count(*) AS new_users,
       round(avg(txns)::DECIMAL(38, 10), 2)::DOUBLE AS avg_txns,
       round(avg(volume)::DECIMAL(38, 8), 2)::DOUBLE AS avg_ltv_usd,
       round(sum(volume), 2)::DOUBLE AS cohort_volume_usd,
       (sum(count(*)) OVER (ORDER BY cohort_date NULLS FIRST))::BIGINT AS cumulative_users
FROM senders
GROUP BY cohort_date
