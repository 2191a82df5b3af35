SELECT * FROM price_snapshots
UNION ALL
SELECT * EXCLUDE (delivery_id, received_at) FROM snapshot_deliveries
