WITH winners AS (
    SELECT *
    FROM txn_updates
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY updated_at DESC, update_id DESC) = 1
), corrected AS (
    SELECT * FROM chain_transactions ANTI JOIN winners USING (transaction_hash)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE NOT removed
), versions AS (
    SELECT *, false AS is_new FROM chain_transactions
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM corrected
)
SELECT timestamp::DATE AS trade_date,
       chain,
       count(*) FILTER (NOT is_new) AS txn_count_before,
       count(*) FILTER (is_new) AS txn_count_after,
       coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))) FILTER (NOT is_new), 0)::DOUBLE AS volume_before_usd,
       coalesce(sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))) FILTER (is_new), 0)::DOUBLE AS volume_after_usd
FROM versions
WHERE status = 'confirmed'
GROUP BY trade_date, chain
HAVING txn_count_before <> txn_count_after OR round(abs(volume_after_usd - volume_before_usd), 6) > 0.005
