SELECT from_address,
       row_number() OVER history AS txn_number,
       transaction_hash, timestamp, amount_usd,
       avg(amount_usd) OVER (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline_usd,
       amount_usd / baseline_usd AS spike_ratio
FROM chain_transactions
WHERE status = 'confirmed' AND from_address IS NOT NULL AND timestamp IS NOT NULL
  AND amount_usd > 0 AND NOT isnan(amount_usd)
WINDOW history AS (PARTITION BY from_address ORDER BY timestamp, transaction_hash, amount_usd)
QUALIFY amount_usd >= 10000 AND txn_number > 3 AND amount_usd > 10 * baseline_usd
