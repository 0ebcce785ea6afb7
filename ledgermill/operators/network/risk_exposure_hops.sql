WITH RECURSIVE payments AS (
    SELECT from_address, to_address, chain
    FROM chain_transactions
    WHERE status = 'confirmed' AND amount_usd >= 10000 AND NOT isnan(amount_usd) AND from_address IS NOT NULL
), reached(address, hops, nearest_source) USING KEY (address) AS (
    SELECT from_address, 0, from_address
    FROM payments
    GROUP BY from_address
    HAVING count(*) > 10 AND count(DISTINCT chain) > 2
    UNION ALL
    SELECT to_address, min(hops) + 1, min(nearest_source)
    FROM reached
    JOIN payments ON from_address = address
    WHERE to_address NOT IN (SELECT address FROM recurring.reached)
    GROUP BY to_address
)
SELECT * FROM reached
