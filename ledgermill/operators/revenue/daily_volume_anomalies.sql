WITH days AS (
    SELECT chain, timestamp::DATE AS day, sum(TRY_CAST(amount_usd AS DECIMAL(24, 6)))::DOUBLE AS volume
    FROM chain_transactions
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT chain, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS trade_date
    FROM days
    GROUP BY chain
), series AS (
    SELECT c.chain, trade_date, coalesce(volume, 0) AS volume_usd
    FROM calendar c
    LEFT JOIN days d ON c.chain IS NOT DISTINCT FROM d.chain AND trade_date = day
), baselines AS (
    SELECT *,
           avg(volume_usd) OVER earlier AS baseline_mean_usd,
           stddev_samp(volume_usd) OVER earlier AS baseline_stddev_usd
    FROM series
    WINDOW earlier AS (PARTITION BY chain ORDER BY trade_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 28
)
SELECT *,
       (volume_usd - baseline_mean_usd) / nullif(baseline_stddev_usd, 0) AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM baselines
