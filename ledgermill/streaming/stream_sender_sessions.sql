WITH payments AS (
    SELECT *, timestamp > lag(timestamp) OVER history + INTERVAL 30 MINUTE AS follows_break
    FROM chain_transactions
    WHERE from_address IS NOT NULL AND timestamp IS NOT NULL
    WINDOW history AS (PARTITION BY from_address ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (follows_break) OVER (PARTITION BY from_address ORDER BY timestamp) AS burst FROM payments
)
SELECT from_address,
       min(timestamp) AS session_start,
       max(timestamp) AS session_end,
       count(*) AS txn_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))), 0)::DOUBLE AS volume_usd
FROM numbered
GROUP BY from_address, burst
