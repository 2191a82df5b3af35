-- uses: deal_scores
SELECT route_origin, route_dest, carrier, cabin_class, departure_date,
       snapshot_id, polled_at, price_usd, seats_remaining, baseline_median_usd, deal_score, is_deal
FROM deal_scores
QUALIFY row_number() OVER (
    PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date
    ORDER BY polled_at DESC, price_usd, snapshot_id NULLS LAST, seats_remaining NULLS LAST) = 1
