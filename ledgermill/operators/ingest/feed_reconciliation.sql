WITH lines AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS doc FROM txn_feed
), feed AS (
    SELECT doc ->> 'transaction_hash' AS transaction_hash, line_id, doc ->> 'status' AS status,
           CASE WHEN json_type(doc, '$.amount_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(doc ->> 'amount_usd', '-?\d+(\.\d+)?')
                THEN (doc ->> 'amount_usd')::DOUBLE END::DECIMAL(24, 6) AS amount
    FROM lines
    WHERE transaction_hash <> ''
), stored AS (
    SELECT transaction_hash, row_number() OVER () AS row_id, status, TRY_CAST(amount_usd AS DECIMAL(24, 6)) AS amount
    FROM chain_transactions
), pairs AS (
    SELECT transaction_hash, line_id, row_id,
           (f.amount IS NULL AND s.amount IS NULL) OR abs(f.amount - s.amount) < 0.005 AS same_amount,
           f.status IS NOT DISTINCT FROM s.status AS same_status
    FROM feed f
    FULL JOIN stored s USING (transaction_hash)
)
SELECT transaction_hash,
       count(DISTINCT line_id) AS feed_rows,
       count(DISTINCT row_id) AS stored_rows,
       CASE WHEN stored_rows = 0 THEN 'feed_only'
            WHEN feed_rows = 0 THEN 'stored_only'
            WHEN bool_or(same_amount AND same_status) THEN 'matched'
            WHEN bool_or(same_amount) THEN 'status_differs'
            ELSE 'amount_differs' END AS outcome
FROM pairs
GROUP BY transaction_hash
