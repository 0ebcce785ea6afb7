WITH ranked AS (
    SELECT coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))), 0) AS volume,
           row_number() OVER (ORDER BY volume DESC) <= greatest(count(*) OVER () // 10, 1) AS is_top
    FROM chain_transactions
    WHERE from_address IS NOT NULL
    GROUP BY from_address
)
SELECT count(*) AS users,
       count(*) FILTER (is_top) AS power_users,
       coalesce(sum(volume) FILTER (is_top), 0)::DOUBLE AS power_user_volume_usd,
       100 * power_user_volume_usd / greatest(sum(volume), 1) AS volume_share_pct
FROM ranked
