WITH windows AS (
    SELECT chain, status, date_trunc('hour', timestamp) - to_hours(unnest(range(6))) AS window_start
    FROM chain_transactions
    WHERE timestamp IS NOT NULL
)
SELECT chain,
       window_start,
       window_start + INTERVAL 6 HOUR AS window_end,
       count(*) AS total_transactions,
       count(*) FILTER (status = 'failed') AS failed_transaction_count,
       100 * failed_transaction_count / total_transactions AS failed_transaction_rate_pct
FROM windows
GROUP BY chain, window_start
