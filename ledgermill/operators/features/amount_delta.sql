WITH payments AS (
    SELECT from_address, transaction_hash, timestamp, if(isnan(amount_usd), NULL, amount_usd) AS amount_usd
    FROM chain_transactions
    WHERE status = 'confirmed'
)
SELECT *, lag(amount_usd) OVER by_time AS prev_txn_usd, amount_usd - prev_txn_usd AS amount_delta_usd
FROM payments
WINDOW by_time AS (PARTITION BY from_address ORDER BY timestamp NULLS FIRST, transaction_hash, amount_usd NULLS FIRST)
