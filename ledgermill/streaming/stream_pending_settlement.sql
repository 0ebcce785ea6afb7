WITH pending AS (
    SELECT transaction_hash, min(ingested_at) AS pending_since
    FROM chain_transactions
    WHERE status = 'pending'
    GROUP BY ALL
)
SELECT p.transaction_hash,
       pending_since,
       CASE WHEN removed THEN 'removed' ELSE coalesce(status, 'unsettled') END AS outcome,
       updated_at AS settled_at
FROM pending p
LEFT JOIN txn_updates u
    ON u.transaction_hash = p.transaction_hash AND (removed OR status IN ('confirmed', 'failed'))
   AND updated_at BETWEEN pending_since AND pending_since + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY p.transaction_hash ORDER BY updated_at, update_id) = 1
