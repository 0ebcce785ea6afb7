SELECT ingested_at::DATE AS ingest_date,
       count(*) AS total_rows,
       count(*) FILTER (from_address IS NULL) AS missing_sender,
       count(*) FILTER (chain IS NULL) AS missing_chain,
       count(*) FILTER (timestamp IS NULL) AS missing_timestamp,
       count(*) FILTER (amount_usd IS NULL OR isnan(amount_usd)) AS missing_amount,
       count(*) FILTER (amount_usd <= 0) AS non_positive_amount,
       count(*) FILTER (gas_fee_usd IS NULL OR isnan(gas_fee_usd)) AS missing_fee,
       count(*) FILTER (status IS NULL OR status NOT IN ('confirmed', 'failed', 'pending')) AS unknown_status,
       count(*) FILTER (delivery > 1) AS repeated_hash
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_hash ORDER BY ingested_at) AS delivery FROM chain_transactions
)
GROUP BY ALL
