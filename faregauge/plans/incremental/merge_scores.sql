-- uses: deal_scores, scored_deliveries
SELECT *, NULL::BIGINT AS delivery_id
FROM deal_scores
ANTI JOIN scored_deliveries USING (snapshot_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at)
FROM scored_deliveries
WHERE snapshot_id IS NOT NULL
QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY snapshot_id)
