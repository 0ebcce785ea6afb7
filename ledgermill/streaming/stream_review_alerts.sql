SELECT transaction_hash, ingested_at AS flagged_at, from_address, chain, amount_usd
FROM chain_transactions
WHERE amount_usd >= 50000 AND NOT isnan(amount_usd)
QUALIFY row_number() OVER (
    PARTITION BY transaction_hash ORDER BY ingested_at, amount_usd DESC, from_address NULLS FIRST, chain NULLS FIRST
) = 1
