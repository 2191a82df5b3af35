-- uses: staged_snapshots
SELECT snapshot_id,
       count(*) AS row_count,
       count(DISTINCT whole_row) AS variant_count,
       variant_count > 1 AS is_conflict,
       min(price_usd) AS low_price_usd,
       max(price_usd) AS high_price_usd
FROM staged_snapshots whole_row
WHERE snapshot_id IS NOT NULL
GROUP BY snapshot_id
HAVING row_count > 1
