WITH payments AS (
    SELECT *, TRY_CAST(gas_fee_usd AS DECIMAL(24, 6)) AS fee
    FROM chain_transactions
    WHERE status = 'confirmed' AND NOT isnan(amount_usd)
), banded AS (
    SELECT *, ntile(4) OVER by_size AS band
    FROM payments
    WINDOW by_size AS (
        ORDER BY amount_usd, timestamp NULLS FIRST, transaction_hash, chain NULLS FIRST, fee NULLS FIRST
    )
)
SELECT band::INTEGER AS amount_quartile,
       chain,
       count(*) AS txn_count,
       min(amount_usd) AS min_amount_usd,
       max(amount_usd) AS max_amount_usd,
       sum(amount_usd::DECIMAL(24, 6))::DOUBLE AS volume_usd,
       coalesce(sum(fee), 0)::DOUBLE AS fees_usd
FROM banded
GROUP BY ALL
