SELECT from_address,
       count(*) AS high_value_count,
       sum(amount_usd) AS high_value_volume_usd,
       max(amount_usd) AS max_single_txn_usd,
       count(DISTINCT chain) AS chains_used,
       CASE WHEN count(*) > 10 AND chains_used > 2 THEN 'HIGH' WHEN count(*) > 5 THEN 'MEDIUM' ELSE 'LOW' END
           AS risk_tier
FROM chain_transactions
WHERE status = 'confirmed' AND amount_usd >= 10000 AND NOT isnan(amount_usd)
GROUP BY from_address
