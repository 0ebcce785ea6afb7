WITH users AS (
    SELECT from_address, coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))), 0) AS volume
    FROM chain_transactions
    WHERE from_address IS NOT NULL
    GROUP BY ALL
)
SELECT from_address,
       row_number() OVER largest_first AS user_rank,
       volume::DOUBLE AS total_volume_usd,
       100 * sum(volume) OVER largest_first / greatest(sum(volume) OVER (), 1) AS cumulative_share_pct
FROM users
WINDOW largest_first AS (ORDER BY volume DESC, from_address)
QUALIFY user_rank <= greatest(count(*) OVER () // 10, 1)
