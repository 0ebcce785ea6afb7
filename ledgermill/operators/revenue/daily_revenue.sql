WITH days AS (
    SELECT timestamp::DATE AS trade_date, chain, count(*) AS txn_count,
           sum(TRY_CAST(amount_usd AS DECIMAL(24, 6))) AS volume,
           sum(TRY_CAST(gas_fee_usd AS DECIMAL(24, 6))) AS fees
    FROM chain_transactions
    WHERE status = 'confirmed'
    GROUP BY ALL
)
SELECT trade_date, chain, txn_count,
       volume::DOUBLE AS total_volume_usd,
       fees::DOUBLE AS total_fees_usd,
       (sum(volume) OVER recent)::DOUBLE AS rolling_7d_volume_usd,
       (avg(volume) OVER recent)::DOUBLE AS rolling_7d_avg_daily_usd,
       CASE WHEN volume <> 0 THEN round(100 * fees / volume, 4) END AS fee_rate_pct
FROM days
WINDOW recent AS (PARTITION BY chain ORDER BY trade_date NULLS FIRST ROWS 6 PRECEDING)
