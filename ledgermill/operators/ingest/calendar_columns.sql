SELECT year(timestamp)::INTEGER AS year,
       month(timestamp)::INTEGER AS month,
       day(timestamp)::INTEGER AS day,
       count(*) AS txn_count,
       count(*) FILTER (
           t.year IS DISTINCT FROM year(timestamp)
           OR t.month IS DISTINCT FROM month(timestamp)
           OR t.day IS DISTINCT FROM day(timestamp)
       ) AS corrected_rows
FROM chain_transactions t
GROUP BY 1, 2, 3
