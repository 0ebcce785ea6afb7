WITH days AS (
    SELECT chain, timestamp::DATE AS day, count(*) AS txns, sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))) AS volume
    FROM chain_transactions
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT chain, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS trade_date
    FROM days
    GROUP BY chain
)
SELECT c.chain, trade_date,
       coalesce(txns, 0) AS txn_count,
       coalesce(volume, 0)::DOUBLE AS volume_usd,
       (sum(coalesce(volume, 0)) OVER week)::DOUBLE AS trailing_7d_volume_usd
FROM calendar c
LEFT JOIN days d ON c.chain IS NOT DISTINCT FROM d.chain AND trade_date = day
WINDOW week AS (PARTITION BY c.chain ORDER BY trade_date ROWS 6 PRECEDING)
