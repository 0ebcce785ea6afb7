WITH lines AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS doc FROM txn_feed
), parsed AS (
    SELECT line_id,
           doc ->> 'transaction_hash' AS transaction_hash,
           doc ->> 'from_address' AS from_address,
           doc ->> 'to_address' AS to_address,
           doc ->> 'chain' AS chain,
           doc ->> 'token_symbol' AS token_symbol,
           CASE WHEN json_type(doc, '$.amount_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(doc ->> 'amount_usd', '-?\d+(\.\d+)?')
                THEN (doc ->> 'amount_usd')::DOUBLE END AS amount_usd,
           CASE WHEN json_type(doc, '$.gas_fee_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(doc ->> 'gas_fee_usd', '-?\d+(\.\d+)?')
                THEN (doc ->> 'gas_fee_usd')::DOUBLE END AS gas_fee_usd,
           doc ->> 'tx_type' AS tx_type,
           doc ->> 'status' AS status,
           CASE WHEN regexp_full_match(doc ->> 'timestamp',
                    '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(doc ->> 'timestamp' AS TIMESTAMPTZ) END AS timestamp
    FROM lines
    WHERE doc IS NOT NULL
)
SELECT *, year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month, day(timestamp)::INTEGER AS day
FROM parsed
