WITH periods AS (
    SELECT request_id, chain, unnest([true, false]) AS is_current,
           unnest([current_start, prior_start]) AS first_day, unnest([current_end, prior_end]) AS last_day
    FROM report_requests
    WHERE prior_start IS NOT NULL AND prior_end IS NOT NULL
), figures AS (
    SELECT request_id, is_current,
           count(timestamp) AS txns,
           round_even(coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))) FILTER (status = 'confirmed'), 0), 2)::DOUBLE
               AS volume,
           round_even(100 * count(*) FILTER (status = 'confirmed') / greatest(txns, 1), 2) AS rate
    FROM periods p
    LEFT JOIN chain_transactions t
        ON timestamp::DATE BETWEEN first_day AND last_day AND (p.chain IS NULL OR p.chain = t.chain)
    GROUP BY request_id, is_current
)
SELECT request_id,
       c.txns AS current_transactions, p.txns AS prior_transactions,
       c.volume AS current_volume_usd, p.volume AS prior_volume_usd,
       c.rate AS current_success_rate_pct, p.rate AS prior_success_rate_pct,
       round_even(c.volume - p.volume, 2) AS volume_delta_usd,
       round_even(100 * (c.volume - p.volume) / greatest(abs(p.volume), 1), 2) AS volume_growth_pct,
       c.txns - p.txns AS transaction_count_delta,
       round_even(100 * (c.txns - p.txns) / greatest(p.txns, 1), 2) AS transaction_count_growth_pct,
       round_even(c.rate - p.rate, 2) AS success_rate_delta_pp
FROM figures c
JOIN figures p USING (request_id)
WHERE c.is_current AND NOT p.is_current
