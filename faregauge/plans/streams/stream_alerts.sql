-- uses: scored_deliveries
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date,
       price_usd, delivery_id, received_at, baseline_median_usd, deal_score,
       (baseline_median_usd - price_usd)::DECIMAL(18, 2) AS saving_usd
FROM scored_deliveries
WHERE is_deal AND snapshot_id IS NOT NULL
QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY snapshot_id)
