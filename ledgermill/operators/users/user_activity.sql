SELECT from_address,
       count(*) FILTER (NOT isnan(amount_usd)) AS txn_count,
       coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))), 0)::DOUBLE AS total_volume_usd
FROM chain_transactions
WHERE from_address IS NOT NULL
GROUP BY ALL
