WITH payments AS (
    SELECT DISTINCT from_address, transaction_hash, timestamp, amount_usd
    FROM chain_transactions
    WHERE status = 'confirmed' AND from_address IS NOT NULL AND timestamp IS NOT NULL
      AND amount_usd >= 9000 AND amount_usd < 10000
), spans AS (
    SELECT from_address,
           count(*) OVER last_day AS peak_count,
           timestamp AS window_end,
           sum(amount_usd) OVER last_day AS window_volume_usd,
           count(*) OVER (PARTITION BY from_address) AS near_threshold_count
    FROM payments
    WINDOW last_day AS (PARTITION BY from_address ORDER BY epoch_us(timestamp) RANGE 86_399_999_999 PRECEDING)
)
SELECT *
FROM spans
WHERE peak_count >= 3
QUALIFY row_number() OVER (PARTITION BY from_address ORDER BY peak_count DESC, window_end) = 1
