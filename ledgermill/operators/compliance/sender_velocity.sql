WITH instants AS (
    SELECT from_address, timestamp, count(*) AS txns,
           coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))), 0) AS volume
    FROM chain_transactions
    WHERE status = 'confirmed' AND from_address IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT from_address, timestamp,
       (sum(txns) OVER last_day)::BIGINT AS txn_count_24h,
       (sum(volume) OVER last_day)::DOUBLE AS volume_24h_usd,
       (sum(txns) OVER last_week)::BIGINT AS txn_count_7d,
       (sum(volume) OVER last_week)::DOUBLE AS volume_7d_usd
FROM instants
WINDOW last_day AS (PARTITION BY from_address ORDER BY epoch_us(timestamp) RANGE 86_399_999_999 PRECEDING),
       last_week AS (PARTITION BY from_address ORDER BY epoch_us(timestamp) RANGE 604_799_999_999 PRECEDING)
