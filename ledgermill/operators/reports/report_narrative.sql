WITH payments AS (
    SELECT status, date_trunc('week', timestamp)::DATE AS week_start,
           coalesce(TRY_CAST(amount_usd AS DECIMAL(24, 6)), 0) AS amount,
           coalesce(TRY_CAST(gas_fee_usd AS DECIMAL(24, 6)), 0) AS fee
    FROM chain_transactions
    WHERE timestamp IS NOT NULL
), weeks AS (
    SELECT week_start, count(*) AS n,
           round_even(sum(amount), 2)::DOUBLE AS volume,
           round_even(sum(fee), 2)::DOUBLE AS fees,
           round_even(100 * sum(fee) / greatest(sum(amount), 1), 4) AS fee_share,
           round_even(100 * count(*) FILTER (status = 'confirmed') / count(*), 2) AS success,
           count(*) FILTER (amount >= 10000) AS high, count(*) FILTER (amount >= 50000) AS flagged,
           round_even(sum(if(amount >= 10000, amount, 0)), 2)::DOUBLE AS high_volume,
           round_even(sum(if(status = 'confirmed', amount, 0)), 2)::DOUBLE AS settled
    FROM payments
    GROUP BY week_start
), compared AS (
    SELECT c.*, round_even(c.settled - p.settled, 2) AS delta,
           round_even(100 * delta / greatest(abs(p.settled), 1), 2) AS growth
    FROM weeks c
    LEFT JOIN weeks p ON p.week_start = c.week_start - 7
)
SELECT week_start, 1 AS sentence_no,
       format('Total transaction volume reached ${:,.0f} with {:,} transactions ({:.1f}% success rate).',
              volume, n, success) AS sentence
FROM compared
UNION ALL
SELECT week_start, 2, format('Fee revenue totaled ${:,.0f} ({:.3f}% of volume).', fees, fee_share)
FROM compared
UNION ALL
SELECT week_start, 3,
       format('{:,} high-value transactions (≥$10K) totaling ${:,.0f} — {} flagged for compliance review.',
              high, high_volume, flagged)
FROM compared
WHERE high > 0
UNION ALL
SELECT week_start, 4,
       format('WoW volume {} {:.1f}% (${}{:,.0f}).',
              if(growth < 0, 'down', 'up'), abs(growth), if(delta < 0, '-', '+'), abs(delta))
FROM compared
WHERE delta IS NOT NULL
