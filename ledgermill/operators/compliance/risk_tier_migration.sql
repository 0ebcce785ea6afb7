WITH tiers AS (
    SELECT from_address, date_trunc('month', timestamp)::DATE AS first_day,
           (first_day + INTERVAL 1 MONTH)::DATE AS next_first_day,
           sum(amount_usd::DECIMAL(24, 6)) AS volume,
           CASE WHEN count(*) > 10 AND count(DISTINCT chain) > 2 THEN 'HIGH'
                WHEN count(*) > 5 THEN 'MEDIUM'
                ELSE 'LOW' END AS tier
    FROM chain_transactions
    WHERE status = 'confirmed' AND amount_usd >= 10000 AND NOT isnan(amount_usd)
      AND timestamp IS NOT NULL AND from_address IS NOT NULL
    GROUP BY from_address, first_day
)
SELECT coalesce(c.first_day, p.next_first_day) AS month_start,
       coalesce(p.tier, 'NONE') AS from_tier,
       coalesce(c.tier, 'NONE') AS to_tier,
       count(*) AS senders,
       coalesce(sum(c.volume), 0)::DOUBLE AS high_value_volume_usd
FROM tiers c
FULL JOIN tiers p ON c.from_address = p.from_address AND c.first_day = p.next_first_day
WHERE month_start > (SELECT min(first_day) FROM tiers) AND month_start <= (SELECT max(first_day) FROM tiers)
GROUP BY ALL
