-- uses: staged_snapshots, valid_deliveries
SELECT * EXCLUDE (delivery_id, received_at), delivery_id
FROM valid_deliveries
ANTI JOIN staged_snapshots USING (snapshot_id)
WHERE snapshot_id IS NOT NULL
QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY snapshot_id)
