WITH payments AS (
    SELECT from_address, transaction_hash, timestamp, if(isnan(amount_usd), NULL, amount_usd) AS amount_usd
    FROM chain_transactions
    WHERE status = 'confirmed'
)
SELECT *, (ntile(4) OVER overall)::INTEGER AS amount_quartile
FROM payments
WINDOW overall AS (
    ORDER BY amount_usd NULLS FIRST, timestamp NULLS FIRST, transaction_hash, from_address NULLS FIRST
)
