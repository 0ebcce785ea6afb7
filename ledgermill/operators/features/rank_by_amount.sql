WITH payments AS (
    SELECT from_address, transaction_hash, timestamp, if(isnan(amount_usd), NULL, amount_usd) AS amount_usd
    FROM chain_transactions
    WHERE status = 'confirmed'
)
SELECT *, row_number() OVER by_size AS txn_rank_by_amount
FROM payments
WINDOW by_size AS (
    PARTITION BY from_address ORDER BY amount_usd DESC NULLS LAST, timestamp NULLS FIRST, transaction_hash
)
