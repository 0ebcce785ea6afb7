WITH attempts AS (
    SELECT *
    FROM chain_transactions
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(amount_usd)
), failures AS (
    SELECT chain, timestamp, amount_usd,
           (SELECT min(epoch_us(r.timestamp))
            FROM attempts r
            WHERE r.status = 'confirmed' AND r.transaction_hash <> f.transaction_hash
              AND r.from_address = f.from_address AND r.to_address = f.to_address AND r.amount_usd = f.amount_usd
              AND r.timestamp > f.timestamp AND r.timestamp <= f.timestamp + INTERVAL 24 HOUR
           ) - epoch_us(timestamp) AS wait
    FROM attempts f
    WHERE status = 'failed'
)
SELECT chain,
       date_trunc('week', timestamp)::DATE AS week_start,
       count(*) AS failed_count,
       count(wait) AS recovered_count,
       coalesce(sum(amount_usd::DECIMAL(24, 6)) FILTER (wait IS NULL), 0)::DOUBLE AS lost_volume_usd,
       avg(wait) / 1e6 AS avg_recovery_seconds
FROM failures
GROUP BY ALL
