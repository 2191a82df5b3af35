-- uses: deal_scores
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date,
       price_usd, baseline_median_usd, deal_score,
       (baseline_median_usd - price_usd)::DECIMAL(18, 2) AS saving_usd
FROM deal_scores
WHERE is_deal
