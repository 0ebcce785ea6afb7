WITH payments AS (
    SELECT unnest([{scope: 'all', chain: NULL}, {scope: 'chain', chain: chain}]) AS g,
           from_address, status, timestamp::DATE AS day,
           TRY_CAST(amount_usd AS DECIMAL(24, 6)) AS amount,
           TRY_CAST(gas_fee_usd AS DECIMAL(24, 6)) AS fee,
           if(status = 'confirmed', amount::DECIMAL(26, 8), NULL) AS settled
    FROM chain_transactions
), totals AS (
    SELECT g, count(*) AS n, count(*) FILTER (status = 'confirmed') AS confirmed,
           count(*) FILTER (status = 'failed') AS failed,
           coalesce(sum(settled), 0) AS settled_sum, avg(settled) AS settled_mean,
           quantile_cont(settled, [0.5, 0.95, 0.99]) AS levels,
           coalesce(sum(fee), 0) AS fees, coalesce(sum(amount), 0) AS volume,
           count(*) FILTER (amount >= 10000) AS high, count(*) FILTER (amount >= 50000) AS flagged,
           coalesce(sum(amount) FILTER (amount >= 10000), 0) AS high_volume
    FROM payments
    GROUP BY g
), days AS (
    SELECT g, day, sum(amount) AS volume, count(DISTINCT from_address) AS dau
    FROM payments
    WHERE day IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT g, list(coalesce(volume, 0) ORDER BY day) AS daily, avg(dau) AS mean_dau, max(dau) AS peak_dau
    FROM (SELECT g, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM days GROUP BY g)
    LEFT JOIN days USING (g, day)
    GROUP BY g
), senders AS (
    SELECT g, count(amount) AS txns, coalesce(sum(amount), 0) AS volume,
           row_number() OVER (PARTITION BY g ORDER BY volume DESC)
               <= greatest(count(*) OVER (PARTITION BY g) // 10, 1) AS is_top
    FROM payments
    WHERE from_address IS NOT NULL
    GROUP BY g, from_address
), users AS (
    SELECT g, count(*) AS users, avg(txns) AS mean_txns, median(txns) AS median_txns, avg(volume) AS mean_volume,
           100 * sum(volume) FILTER (is_top) / greatest(sum(volume), 1) AS top_share
    FROM senders
    GROUP BY g
)
SELECT g.scope AS scope,
       g.chain AS chain,
       n AS total_transactions,
       confirmed AS confirmed_transactions,
       round_even(100 * confirmed / n, 2) AS success_rate_pct,
       round_even(settled_sum, 2)::DOUBLE AS confirmed_volume_usd,
       round_even(settled_mean, 2) AS avg_transaction_usd,
       round_even(levels[1], 2)::DOUBLE AS median_transaction_usd,
       round_even(levels[2], 2)::DOUBLE AS p95_transaction_usd,
       round_even(levels[3], 2)::DOUBLE AS p99_transaction_usd,
       round_even(fees, 2)::DOUBLE AS total_fee_revenue_usd,
       round_even(volume, 2)::DOUBLE AS total_volume_usd,
       round_even(100 * fees / greatest(volume, 1), 4) AS fee_revenue_pct,
       round_even(list_avg(daily), 2) AS avg_daily_volume_usd,
       round_even(list_max(daily), 2)::DOUBLE AS peak_daily_volume_usd,
       round_even(100 * (daily[-1] / nullif(daily[-8], 0) - 1), 2) AS wow_volume_growth_pct,
       coalesce(len(daily), 0) AS days_analyzed,
       high AS high_value_transaction_count,
       round_even(high_volume, 2)::DOUBLE AS high_value_volume_usd,
       round_even(100 * high / n, 3) AS high_value_pct_of_total,
       failed AS failed_transaction_count,
       round_even(100 * failed / n, 3) AS failed_transaction_rate_pct,
       flagged AS flagged_for_review,
       coalesce(users, 0) AS total_unique_users,
       round_even(mean_txns, 2) AS avg_txn_per_user,
       median_txns AS median_txn_per_user,
       round_even(mean_volume, 2) AS avg_volume_per_user_usd,
       round_even(mean_dau, 0) AS avg_dau,
       peak_dau,
       round_even(coalesce(top_share, 0), 2) AS power_users_top_10pct_volume_pct
FROM totals
LEFT JOIN series USING (g)
LEFT JOIN users USING (g)
