WITH RECURSIVE links AS (
    SELECT unnest([from_address, to_address]) AS a, unnest([to_address, from_address]) AS b,
           amount_usd::DECIMAL(24, 6) AS amount
    FROM chain_transactions
    WHERE status = 'confirmed' AND amount_usd >= 10000 AND NOT isnan(amount_usd) AND from_address <> to_address
), lowest(address, cluster_id) USING KEY (address) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(l.cluster_id)
    FROM lowest l
    JOIN links ON a = l.address
    JOIN recurring.lowest known ON known.address = b AND l.cluster_id < known.cluster_id
    GROUP BY b
)
SELECT address, cluster_id,
       count(*) OVER same AS cluster_size,
       -- Every link is listed from both of its ends.
       sum(sum(amount)) OVER same / 2 AS cluster_volume_usd
FROM lowest
JOIN links ON a = address
GROUP BY address, cluster_id
WINDOW same AS (PARTITION BY cluster_id)
