WITH volumes AS (
    SELECT chain, sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))) AS volume
    FROM chain_transactions
    WHERE from_address IS NOT NULL
    GROUP BY chain, from_address
    HAVING volume > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY chain ORDER BY volume) AS i, count(*) OVER (PARTITION BY chain) AS n
    FROM volumes
)
SELECT chain,
       n AS senders,
       sum(volume)::DOUBLE AS volume_usd,
       100 * sum(volume) FILTER (i > n - greatest(n // 100, 1)) / greatest(volume_usd, 1) AS top_1pct_share_pct,
       100 * sum(volume) FILTER (i > n - greatest(n // 10, 1)) / greatest(volume_usd, 1) AS top_10pct_share_pct,
       sum((2 * i - n - 1) * volume) / (n * volume_usd) AS gini
FROM ranked
GROUP BY chain, n
