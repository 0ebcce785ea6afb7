SELECT token_symbol,
       tx_type,
       count(*) AS txn_count,
       count(DISTINCT from_address) AS senders,
       sum(amount_usd) FILTER (status = 'confirmed' AND NOT isnan(amount_usd)) AS confirmed_volume_usd,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY token_symbol) AS token_share_pct
FROM chain_transactions
GROUP BY token_symbol, tx_type
