SELECT timestamp::DATE AS trade_date,
       chain,
       count(*) AS total_transactions,
       count(*) FILTER (status = 'confirmed') AS confirmed_transactions,
       count(*) FILTER (status = 'failed') AS failed_transaction_count,
       coalesce(sum(amount) FILTER (status = 'confirmed'), 0)::DOUBLE AS confirmed_volume_usd,
       coalesce(sum(TRY_CAST(gas_fee_usd AS DECIMAL(24, 6))), 0)::DOUBLE AS fee_revenue_usd,
       count(*) FILTER (amount >= 10000) AS high_value_transaction_count,
       count(*) FILTER (amount >= 50000) AS flagged_for_review
FROM (SELECT *, TRY_CAST(amount_usd AS DECIMAL(24, 6)) AS amount FROM chain_transactions)
WHERE timestamp IS NOT NULL
GROUP BY ALL
