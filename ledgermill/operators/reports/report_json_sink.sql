WITH covered AS (
    SELECT r.*, from_address, timestamp::DATE AS paid_on, max(paid_on) OVER (PARTITION BY request_id) AS last_day,
           coalesce(TRY_CAST(amount_usd AS DECIMAL(24, 6)), 0) AS amount
    FROM report_requests r
    JOIN chain_transactions t
        ON timestamp::DATE BETWEEN current_start AND current_end AND (r.chain IS NULL OR r.chain = t.chain)
)
SELECT request_id,
       coalesce(any_value(title), 'Weekly KPI Summary') AS title,
       coalesce(any_value(author), 'Analytics Team') AS author,
       min(paid_on) AS period_start,
       max(paid_on) AS period_end,
       count(*) AS total_transactions,
       round_even(sum(amount), 2)::DOUBLE AS total_volume_usd,
       count(DISTINCT from_address) AS total_unique_users,
       round_even(
           100 * (sum(amount) FILTER (paid_on = last_day) / nullif(sum(amount) FILTER (paid_on = last_day - 7), 0) - 1),
           2
       ) AS wow_volume_growth_pct,
       bool_or(prior_start IS NOT NULL AND prior_end IS NOT NULL) AS has_comparison
FROM covered
GROUP BY request_id
