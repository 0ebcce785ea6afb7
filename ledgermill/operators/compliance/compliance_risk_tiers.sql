SELECT from_address,
       count(*) AS high_value_count,
       round(sum(amount), 2)::DOUBLE AS high_value_volume_usd,
       round(max(amount), 2)::DOUBLE AS max_single_txn_usd,
       count(DISTINCT chain) AS chains_used,
       rank() OVER (ORDER BY sum(amount) DESC) AS volume_rank,
       CASE WHEN count(*) > 10 AND chains_used > 2 THEN 'HIGH' WHEN count(*) > 5 THEN 'MEDIUM' ELSE 'LOW' END
           AS risk_tier
FROM (SELECT *, TRY_CAST(amount_usd AS DECIMAL(24, 6)) AS amount FROM chain_transactions)
WHERE status = 'confirmed' AND amount >= 10000
GROUP BY from_address
ORDER BY volume_rank, from_address NULLS FIRST
LIMIT 100
