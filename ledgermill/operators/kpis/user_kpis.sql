WITH users AS (
    SELECT count(*) FILTER (NOT isnan(amount_usd)) AS txns,
           coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))), 0) AS volume,
           row_number() OVER (ORDER BY volume DESC) <= greatest(count(*) OVER () // 10, 1) AS is_top
    FROM chain_transactions
    WHERE from_address IS NOT NULL
    GROUP BY from_address
), days AS (
    SELECT count(DISTINCT from_address) AS dau
    FROM chain_transactions
    WHERE timestamp IS NOT NULL
    GROUP BY timestamp::DATE
)
SELECT count(*) AS total_unique_users,
       round_even(avg(txns), 2) AS avg_txn_per_user,
       median(txns) AS median_txn_per_user,
       round_even(avg(volume), 2) AS avg_volume_per_user_usd,
       (SELECT round_even(avg(dau), 0) FROM days) AS avg_dau,
       (SELECT max(dau) FROM days) AS peak_dau,
       round_even(100 * coalesce(sum(volume) FILTER (is_top), 0) / greatest(sum(volume), 1), 2)
           AS power_users_top_10pct_volume_pct
FROM users
