WITH lines AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS doc FROM txn_feed
), checked AS (
    SELECT line_id,
           nullif(doc ->> 'transaction_hash', '') AS transaction_hash,
           CASE WHEN json_type(doc, '$.amount_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(doc ->> 'amount_usd', '-?\d+(\.\d+)?')
                THEN (doc ->> 'amount_usd')::DOUBLE END AS amount,
           CASE WHEN regexp_full_match(doc ->> 'timestamp',
                    '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(doc ->> 'timestamp' AS TIMESTAMPTZ) END AS paid_at,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN transaction_hash IS NULL THEN 'no_hash'
                WHEN paid_at IS NULL THEN 'bad_timestamp'
                WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount' END AS defect
    FROM lines
)
SELECT line_id, transaction_hash,
       coalesce(defect, if(line_id = min(line_id) OVER same, 'accepted', 'duplicate_hash')) AS outcome
FROM checked
WINDOW same AS (PARTITION BY transaction_hash, defect)
