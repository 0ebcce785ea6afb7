WITH payments AS (
    SELECT status = 'confirmed' AS confirmed, if(confirmed, TRY_CAST(amount_usd AS DECIMAL(26, 8)), NULL) AS amount
    FROM chain_transactions
)
SELECT count(*) AS total_transactions,
       count(*) FILTER (confirmed) AS confirmed_transactions,
       round_even(100 * confirmed_transactions / greatest(count(*), 1), 2) AS success_rate_pct,
       round_even(coalesce(sum(amount), 0), 2)::DOUBLE AS total_volume_usd,
       round_even(avg(amount), 2) AS avg_transaction_usd,
       round_even(quantile_cont(amount, 0.5), 2)::DOUBLE AS median_transaction_usd,
       round_even(quantile_cont(amount, 0.95), 2)::DOUBLE AS p95_transaction_usd,
       round_even(quantile_cont(amount, 0.99), 2)::DOUBLE AS p99_transaction_usd
FROM payments
