WITH contents AS (
    SELECT transaction_hash, from_address, to_address, chain, token_symbol,
           if(isnan(amount_usd), NULL, amount_usd) AS amount_usd,
           if(isnan(gas_fee_usd), NULL, gas_fee_usd) AS gas_fee_usd,
           tx_type, status, timestamp, max(ingested_at) AS latest, count(*) AS copies
    FROM chain_transactions
    GROUP BY ALL
)
SELECT * EXCLUDE (latest, copies), (sum(copies) OVER same)::BIGINT AS deliveries, count(*) OVER same AS versions
FROM contents
WINDOW same AS (PARTITION BY transaction_hash)
QUALIFY row_number() OVER (
    same ORDER BY latest DESC, from_address DESC, to_address DESC, chain DESC, token_symbol DESC,
                  amount_usd DESC, gas_fee_usd DESC, tx_type DESC, status DESC, timestamp DESC
) = 1
