WITH winners AS (
    SELECT *
    FROM txn_updates
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY updated_at DESC, update_id DESC) = 1
), corrected AS (
    SELECT * FROM chain_transactions ANTI JOIN winners USING (transaction_hash)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE NOT removed
)
SELECT transaction_hash, from_address, to_address, chain, token_symbol,
       if(isnan(amount_usd), NULL, amount_usd) AS amount_usd,
       if(isnan(gas_fee_usd), NULL, gas_fee_usd) AS gas_fee_usd,
       tx_type, status, timestamp, update_id
FROM corrected
