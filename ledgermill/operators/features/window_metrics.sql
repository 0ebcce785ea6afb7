WITH payments AS (
    SELECT from_address, transaction_hash, timestamp, if(isnan(amount_usd), NULL, amount_usd) AS amount_usd
    FROM chain_transactions
    WHERE status = 'confirmed'
), numbered AS (
    SELECT *, amount_usd::DECIMAL(24, 6) AS exact, row_number() OVER by_time AS step
    FROM payments
    WINDOW by_time AS (
        PARTITION BY from_address ORDER BY timestamp NULLS FIRST, transaction_hash, amount_usd NULLS FIRST
    )
)
SELECT from_address,
       timestamp::DATE AS trade_date,
       amount_usd,
       (sum(exact) OVER history)::DOUBLE AS running_total_usd,
       avg(exact) OVER (history ROWS 6 PRECEDING) AS rolling_7d_avg_usd,
       row_number() OVER by_size AS txn_rank_by_amount,
       lag(amount_usd) OVER history AS prev_txn_usd,
       amount_usd - prev_txn_usd AS amount_delta_usd,
       (ntile(4) OVER overall)::INTEGER AS amount_quartile
FROM numbered
WINDOW history AS (PARTITION BY from_address ORDER BY step),
       by_size AS (PARTITION BY from_address ORDER BY exact DESC NULLS LAST, step),
       overall AS (
           ORDER BY exact NULLS FIRST, timestamp NULLS FIRST, transaction_hash, from_address NULLS FIRST, step
       )
