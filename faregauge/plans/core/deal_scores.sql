-- uses: staged_snapshots, route_baselines
SELECT polled.* RENAME (quarter_bucket AS departure_quarter),
       median_fare_usd AS baseline_median_usd,
       p25_fare_usd AS baseline_p25_usd,
       p75_fare_usd AS baseline_p75_usd,
       sample_size AS baseline_sample_size,
       ((median_fare_usd::DECIMAL(30, 2) - price_usd) * 100)::BIGINT
           / nullif(median_fare_usd::DECIMAL(30, 2) * 100, 0)::BIGINT AS deal_score,
       price_usd <= 0.85 * nullif(median_fare_usd, 0)::DECIMAL(30, 2) AS is_deal
FROM (SELECT *, quarter(departure_date) AS quarter_bucket FROM staged_snapshots) polled
LEFT JOIN route_baselines USING (route_origin, route_dest, quarter_bucket)
