SELECT chain,
       greatest(ingested_at::DATE - timestamp::DATE, 0)::INTEGER AS days_late,
       count(*) AS txn_count,
       coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))), 0)::DOUBLE AS volume_usd,
       count(DISTINCT timestamp::DATE) AS trade_dates,
       100 * sum(txn_count) OVER (PARTITION BY chain ORDER BY days_late) / sum(txn_count) OVER (PARTITION BY chain)
           AS complete_pct
FROM chain_transactions
WHERE timestamp IS NOT NULL
GROUP BY chain, days_late
