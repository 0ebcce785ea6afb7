WITH lines AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS doc FROM txn_feed
)
SELECT doc ->> 'transaction_hash' AS transaction_hash,
       line_id,
       gateway,
       doc ->> 'from_address' AS from_address,
       doc ->> 'chain' AS chain,
       doc ->> 'status' AS status,
       CASE WHEN json_type(doc, '$.amount_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(doc ->> 'amount_usd', '-?\d+(\.\d+)?')
            THEN (doc ->> 'amount_usd')::DOUBLE END AS amount_usd,
       count(*) OVER (PARTITION BY transaction_hash) AS deliveries
FROM lines
WHERE transaction_hash <> ''
QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_hash)
