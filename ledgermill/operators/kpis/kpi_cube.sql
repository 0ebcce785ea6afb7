SELECT GROUPING(month_start, chain, token_symbol, tx_type)::INTEGER AS rolled_up,
       month_start, chain, token_symbol, tx_type,
       count(*) AS total_transactions,
       count(*) FILTER (status = 'confirmed') AS confirmed_transactions,
       coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))) FILTER (status = 'confirmed'), 0)::DOUBLE
           AS confirmed_volume_usd,
       coalesce(sum(TRY_CAST(gas_fee_usd AS DECIMAL(24, 6))), 0)::DOUBLE AS fee_revenue_usd,
       count(DISTINCT from_address) AS unique_users
FROM (SELECT *, date_trunc('month', timestamp)::DATE AS month_start FROM chain_transactions)
GROUP BY CUBE (month_start, chain, token_symbol, tx_type)
HAVING count(*) > 0
