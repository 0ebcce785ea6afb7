WITH weeks AS (
    SELECT chain, date_trunc('week', timestamp)::DATE AS week_start, count(*) AS txns,
           round_even(coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))) FILTER (status = 'confirmed'), 0), 2)::DOUBLE
               AS volume,
           round_even(100 * count(*) FILTER (status = 'confirmed') / count(*), 2) AS rate
    FROM chain_transactions
    WHERE timestamp IS NOT NULL
    GROUP BY chain, week_start
)
SELECT c.chain, c.week_start, c.txns AS total_transactions, c.volume AS total_volume_usd, c.rate AS success_rate_pct,
       round_even(c.volume - p.volume, 2) AS volume_delta_usd,
       round_even(100 * (c.volume - p.volume) / greatest(abs(p.volume), 1), 2) AS volume_growth_pct,
       c.txns - p.txns AS transaction_count_delta,
       round_even(100 * (c.txns - p.txns) / greatest(p.txns, 1), 2) AS transaction_count_growth_pct,
       round_even(c.rate - p.rate, 2) AS success_rate_delta_pp
FROM weeks c
LEFT JOIN weeks p ON c.chain IS NOT DISTINCT FROM p.chain AND p.week_start = c.week_start - 7
