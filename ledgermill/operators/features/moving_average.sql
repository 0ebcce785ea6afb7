WITH payments AS (
    SELECT from_address, transaction_hash, timestamp, if(isnan(amount_usd), NULL, amount_usd) AS amount_usd
    FROM chain_transactions
    WHERE status = 'confirmed'
)
SELECT *, avg(amount_usd::DECIMAL(24, 6)) OVER (by_time ROWS 6 PRECEDING) AS rolling_7d_avg_usd
FROM payments
WINDOW by_time AS (PARTITION BY from_address ORDER BY timestamp NULLS FIRST, transaction_hash, amount_usd NULLS FIRST)
