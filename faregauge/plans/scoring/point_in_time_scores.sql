-- uses: staged_snapshots, baseline_states
SELECT snapshot_id, polled_at, s.route_origin, s.route_dest, carrier, cabin_class, departure_date,
       price_usd,
       quartiles[2] AS baseline_median_usd,
       sample_size AS baseline_sample_size,
       valid_from AS baseline_loaded_at,
       (baseline_median_usd - price_usd) / nullif(baseline_median_usd, 0) AS deal_score,
       price_usd <= 0.85 * nullif(baseline_median_usd, 0)::DECIMAL(30, 2) AS is_deal
FROM staged_snapshots s
ASOF LEFT JOIN baseline_states b ON s.route_origin = b.route_origin AND s.route_dest = b.route_dest
    AND quarter(s.departure_date) = b.quarter_bucket AND s.polled_at >= b.valid_from
