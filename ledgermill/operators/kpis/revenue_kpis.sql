WITH days AS (
    SELECT timestamp::DATE AS day,
           coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))), 0) AS volume,
           coalesce(sum(TRY_CAST(gas_fee_usd AS DECIMAL(24, 6))), 0) AS fees
    FROM chain_transactions
    GROUP BY ALL
), series AS (
    SELECT coalesce(list(coalesce(volume, 0) ORDER BY day), []) AS daily
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM days)
    LEFT JOIN days USING (day)
), totals AS (
    SELECT coalesce(sum(fees), 0) AS fees, coalesce(sum(volume), 0) AS volume, (SELECT daily FROM series) AS daily
    FROM days
)
SELECT round_even(fees, 2)::DOUBLE AS total_fee_revenue_usd,
       round_even(volume, 2)::DOUBLE AS total_volume_usd,
       round_even(100 * fees / greatest(volume, 1), 4) AS fee_revenue_pct,
       round_even(list_avg(daily), 2) AS avg_daily_volume_usd,
       round_even(list_max(daily), 2)::DOUBLE AS peak_daily_volume_usd,
       round_even(100 * (daily[-1] / nullif(daily[-8], 0) - 1), 2) AS wow_volume_growth_pct,
       len(daily) AS days_analyzed
FROM totals
