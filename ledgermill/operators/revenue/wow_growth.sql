WITH days AS (
    SELECT token_symbol, timestamp::DATE AS day, sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))) AS volume
    FROM chain_transactions
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT token_symbol, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS trade_date
    FROM days
    GROUP BY token_symbol
), series AS (
    SELECT c.token_symbol, trade_date, coalesce(volume, 0) AS volume,
           lag(coalesce(d.volume, 0), 7) OVER (PARTITION BY c.token_symbol ORDER BY trade_date) AS earlier
    FROM calendar c
    LEFT JOIN days d ON c.token_symbol IS NOT DISTINCT FROM d.token_symbol AND trade_date = day
)
SELECT token_symbol, trade_date,
       volume::DOUBLE AS volume_usd,
       earlier::DOUBLE AS prior_volume_usd,
       round_even(100 * (volume - earlier) / nullif(earlier, 0), 2) AS wow_volume_growth_pct
FROM series
