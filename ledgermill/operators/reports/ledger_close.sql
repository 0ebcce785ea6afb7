WITH lines AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS doc FROM txn_feed
), parsed AS (
    SELECT line_id,
           doc ->> 'transaction_hash' AS transaction_hash,
           doc ->> 'from_address' AS from_address,
           CASE WHEN json_type(doc, '$.amount_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(doc ->> 'amount_usd', '-?\d+(\.\d+)?')
                THEN (doc ->> 'amount_usd')::DOUBLE END AS amount_usd,
           CASE WHEN json_type(doc, '$.gas_fee_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(doc ->> 'gas_fee_usd', '-?\d+(\.\d+)?')
                THEN (doc ->> 'gas_fee_usd')::DOUBLE END AS gas_fee_usd,
           doc ->> 'status' AS status,
           CASE WHEN regexp_full_match(doc ->> 'timestamp',
                    '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(doc ->> 'timestamp' AS TIMESTAMPTZ) END AS timestamp
    FROM lines
), versions AS (
    SELECT *, 1 AS trust, row_number() OVER (ORDER BY updated_at DESC, update_id DESC) AS place FROM txn_updates
    UNION ALL BY NAME
    SELECT *, 2 AS trust, row_number() OVER (
               ORDER BY ingested_at DESC, from_address DESC, to_address DESC, chain DESC, token_symbol DESC,
                        if(isnan(amount_usd), NULL, amount_usd) DESC, if(isnan(gas_fee_usd), NULL, gas_fee_usd) DESC,
                        tx_type DESC, status DESC, timestamp DESC
           ) AS place
    FROM chain_transactions
    UNION ALL BY NAME
    SELECT *, 3 AS trust, line_id AS place
    FROM parsed
    WHERE transaction_hash <> '' AND timestamp IS NOT NULL AND amount_usd > 0
), ledger AS (
    SELECT *, TRY_CAST(amount_usd AS DECIMAL(24, 6)) AS amount, TRY_CAST(gas_fee_usd AS DECIMAL(24, 6)) AS fee
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY trust, place) = 1 AND removed IS NOT TRUE
), weeks AS (
    SELECT date_trunc('week', timestamp::DATE)::DATE AS week_start,
           count(*) FILTER (trust = 1) AS update_rows,
           count(*) FILTER (trust = 2) AS indexer_rows,
           count(*) FILTER (trust = 3) AS feed_rows,
           count(*) AS total_transactions,
           round_even(coalesce(sum(amount), 0), 2)::DOUBLE AS total_volume_usd,
           round_even(coalesce(sum(fee), 0), 2)::DOUBLE AS total_fee_revenue_usd,
           count(*) FILTER (amount >= 10000) AS high_value_transaction_count,
           count(*) FILTER (amount >= 50000) AS flagged_for_review,
           count(DISTINCT from_address) AS total_unique_users,
           round_even(100 * count(*) FILTER (status = 'confirmed') / count(*), 2) AS success_rate_pct,
           round_even(coalesce(sum(amount) FILTER (status = 'confirmed'), 0), 2)::DOUBLE AS confirmed_volume_usd
    FROM ledger
    WHERE timestamp IS NOT NULL
    GROUP BY week_start
)
SELECT c.*,
       round_even(100 * (c.confirmed_volume_usd - p.confirmed_volume_usd) / greatest(abs(p.confirmed_volume_usd), 1), 2)
           AS volume_growth_pct
FROM weeks c
LEFT JOIN weeks p ON p.week_start = c.week_start - 7
