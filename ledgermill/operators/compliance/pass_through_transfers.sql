WITH transfers AS (
    SELECT DISTINCT transaction_hash, from_address, to_address, timestamp, amount_usd::DECIMAL(24, 6) AS amount
    FROM chain_transactions
    WHERE status = 'confirmed' AND amount_usd >= 10000 AND NOT isnan(amount_usd)
      AND timestamp IS NOT NULL AND from_address <> to_address
)
SELECT o.from_address AS address,
       i.transaction_hash AS in_hash, i.timestamp AS in_timestamp, i.amount::DOUBLE AS in_amount_usd,
       o.transaction_hash AS out_hash, o.timestamp AS out_timestamp, o.amount::DOUBLE AS out_amount_usd
FROM transfers o
JOIN transfers i
    ON i.to_address = o.from_address AND i.timestamp < o.timestamp AND i.timestamp >= o.timestamp - INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY o ORDER BY i.timestamp DESC, i.amount DESC, i.transaction_hash) = 1
    AND o.amount BETWEEN 0.9 * i.amount AND i.amount
