WITH legs AS (
    SELECT unnest([from_address, to_address]) AS address, unnest([to_address, from_address]) AS other,
           unnest([true, false]) AS sent, TRY_CAST(amount_usd AS DECIMAL(24, 6)) AS amount
    FROM chain_transactions
    WHERE status = 'confirmed'
)
SELECT address,
       count(*) FILTER (sent) AS sent_count,
       count(*) FILTER (NOT sent) AS received_count,
       coalesce(sum(amount) FILTER (sent), 0)::DOUBLE AS sent_usd,
       coalesce(sum(amount) FILTER (NOT sent), 0)::DOUBLE AS received_usd,
       coalesce(sum(if(sent, -amount, amount)), 0)::DOUBLE AS net_flow_usd,
       count(DISTINCT other) FILTER (other <> address) AS counterparties
FROM legs
WHERE address IS NOT NULL
GROUP BY address
