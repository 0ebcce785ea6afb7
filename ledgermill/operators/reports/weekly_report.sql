WITH payments AS (
    SELECT from_address, status, timestamp::DATE AS day, TRY_CAST(gas_fee_usd AS DECIMAL(24, 6)) AS fee,
           TRY_CAST(amount_usd AS DECIMAL(24, 6)) AS amount,
           if(status = 'confirmed', amount::DECIMAL(26, 8), NULL) AS settled
    FROM chain_transactions
    WHERE timestamp IS NOT NULL
), weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start,
           min(day) AS period_start,
           max(day) AS period_end,
           count(*) AS total_transactions,
           round_even(coalesce(sum(amount), 0), 2)::DOUBLE AS total_volume_usd,
           round_even(coalesce(sum(fee), 0), 2)::DOUBLE AS total_fee_revenue_usd,
           count(*) FILTER (amount >= 10000) AS high_value_transaction_count,
           count(*) FILTER (amount >= 50000) AS flagged_for_review,
           count(DISTINCT from_address) AS total_unique_users,
           round_even(100 * count(*) FILTER (status = 'confirmed') / count(*), 2) AS success_rate_pct,
           round_even(coalesce(sum(settled), 0), 2)::DOUBLE AS confirmed_volume_usd,
           round_even(quantile_cont(settled, 0.99), 2)::DOUBLE AS p99_transaction_usd
    FROM payments
    GROUP BY week_start
)
SELECT c.*,
       round_even(100 * (c.confirmed_volume_usd - p.confirmed_volume_usd) / greatest(abs(p.confirmed_volume_usd), 1), 2)
           AS volume_growth_pct,
       2 + (c.high_value_transaction_count > 0)::INTEGER + (p.week_start IS NOT NULL)::INTEGER AS narrative_sentences
FROM weeks c
LEFT JOIN weeks p ON p.week_start = c.week_start - 7
