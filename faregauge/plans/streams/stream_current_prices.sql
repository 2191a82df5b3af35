-- uses: scored_deliveries
SELECT route_origin, route_dest, carrier, cabin_class, departure_date, delivery_id,
       snapshot_id, polled_at, price_usd, seats_remaining, baseline_median_usd, deal_score, is_deal
FROM scored_deliveries
QUALIFY row_number() OVER (
    PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date
    ORDER BY polled_at DESC, delivery_id DESC) = 1
