SELECT from_address, (row_number() OVER by_size)::INTEGER AS txn_rank_by_amount, transaction_hash, timestamp, amount_usd
FROM chain_transactions
WHERE status = 'confirmed' AND from_address IS NOT NULL AND NOT isnan(amount_usd)
WINDOW by_size AS (PARTITION BY from_address ORDER BY amount_usd DESC, timestamp NULLS FIRST, transaction_hash)
QUALIFY txn_rank_by_amount <= 3
