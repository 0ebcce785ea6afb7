SELECT timestamp::DATE AS trade_date,
       chain,
       count(*) AS txn_count,
       quantile_cont(gas_fee_usd, 0.5) AS median_fee_usd,
       quantile_cont(gas_fee_usd, 0.95) AS p95_fee_usd,
       quantile_cont(gas_fee_usd, 0.99) AS p99_fee_usd
FROM chain_transactions
WHERE status = 'confirmed' AND timestamp IS NOT NULL AND NOT isnan(gas_fee_usd)
GROUP BY ALL
