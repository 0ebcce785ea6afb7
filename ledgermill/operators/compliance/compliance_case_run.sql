WITH priced AS (
    SELECT * FROM chain_transactions WHERE from_address IS NOT NULL AND amount_usd > 0 AND NOT isnan(amount_usd)
), dated AS (
    SELECT * FROM priced WHERE status = 'confirmed' AND timestamp IS NOT NULL
), spikes AS (
    SELECT from_address, transaction_hash, timestamp
    FROM dated
    WINDOW history AS (PARTITION BY from_address ORDER BY timestamp, transaction_hash, amount_usd)
    QUALIFY amount_usd >= 10000 AND row_number() OVER history > 3
        AND amount_usd > 10 * avg(amount_usd) OVER (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), structured AS (
    SELECT from_address, transaction_hash, timestamp
    FROM (SELECT DISTINCT from_address, transaction_hash, timestamp, amount_usd FROM dated)
    WHERE amount_usd >= 9000 AND amount_usd < 10000
    QUALIFY count(*) OVER (PARTITION BY from_address ORDER BY epoch_us(timestamp) RANGE 86_399_999_999 PRECEDING) >= 3
), transfers AS (
    SELECT DISTINCT transaction_hash, from_address, to_address, timestamp, amount_usd::DECIMAL(24, 6) AS amount
    FROM dated
    WHERE amount_usd >= 10000 AND from_address <> to_address
), forwarded AS (
    SELECT o.from_address, o.transaction_hash, o.timestamp
    FROM transfers o
    JOIN transfers i
        ON i.to_address = o.from_address AND i.timestamp < o.timestamp AND i.timestamp >= o.timestamp - INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY o ORDER BY i.timestamp DESC, i.amount DESC, i.transaction_hash) = 1
        AND o.amount BETWEEN 0.9 * i.amount AND i.amount
), alerts AS (
    SELECT 'large' AS rule, from_address, transaction_hash, timestamp FROM priced WHERE amount_usd >= 50000
    UNION SELECT 'spike', * FROM spikes
    UNION SELECT 'structuring', * FROM structured
    UNION SELECT 'pass_through', * FROM forwarded
), tiers AS (
    SELECT from_address,
           CASE WHEN count(*) > 10 AND count(DISTINCT chain) > 2 THEN 'HIGH'
                WHEN count(*) > 5 THEN 'MEDIUM'
                ELSE 'LOW' END AS tier
    FROM priced
    WHERE status = 'confirmed' AND amount_usd >= 10000
    GROUP BY from_address
), verdicts AS (
    SELECT address AS from_address, reviewed_at, outcome
    FROM address_reviews
    WHERE outcome IN ('cleared', 'escalated')
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT from_address,
       coalesce(tier, 'NONE') AS risk_tier,
       count(*) FILTER (rule = 'large') AS large_alerts,
       count(*) FILTER (rule = 'spike') AS spike_alerts,
       count(*) FILTER (rule = 'structuring') AS structuring_alerts,
       count(*) FILTER (rule = 'pass_through') AS pass_through_alerts,
       reviewed_at,
       count(rule) FILTER (reviewed_at IS NULL OR timestamp IS NULL OR timestamp > reviewed_at) AS open_alerts,
       CASE WHEN outcome IS NULL THEN 'new'
            WHEN outcome = 'escalated' THEN 'escalated'
            WHEN open_alerts > 0 THEN 'reopened'
            ELSE 'cleared' END AS case_status
FROM (SELECT from_address FROM alerts UNION SELECT from_address FROM tiers WHERE tier = 'HIGH')
LEFT JOIN alerts USING (from_address)
LEFT JOIN tiers USING (from_address)
LEFT JOIN verdicts USING (from_address)
GROUP BY from_address, tier, reviewed_at, outcome
