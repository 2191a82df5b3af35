-- uses: scored_deliveries
SELECT * EXCLUDE (received_at) FROM scored_deliveries
