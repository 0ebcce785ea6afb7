WITH payments AS (SELECT status, TRY_CAST(amount_usd AS DECIMAL(24, 6)) AS amount FROM chain_transactions)
SELECT count(*) FILTER (amount >= 10000) AS high_value_transaction_count,
       round_even(coalesce(sum(amount) FILTER (amount >= 10000), 0), 2)::DOUBLE AS high_value_volume_usd,
       round_even(100 * high_value_transaction_count / greatest(count(*), 1), 3) AS high_value_pct_of_total,
       count(*) FILTER (status = 'failed') AS failed_transaction_count,
       round_even(100 * failed_transaction_count / greatest(count(*), 1), 3) AS failed_transaction_rate_pct,
       count(*) FILTER (amount >= 50000) AS flagged_for_review
FROM payments
