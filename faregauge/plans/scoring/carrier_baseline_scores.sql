-- uses: deal_scores
WITH chosen AS (
    SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date,
           price_usd,
           CASE WHEN n IS NOT NULL THEN 'carrier'
                WHEN baseline_sample_size IS NOT NULL THEN 'route'
                ELSE 'none' END AS baseline_level,
           coalesce(median, baseline_median_usd) AS baseline_median_usd,
           coalesce(n, baseline_sample_size) AS baseline_sample_size
    FROM deal_scores
    LEFT JOIN (
        SELECT route_origin, route_dest, quarter AS departure_quarter, carrier,
               quantile_disc(fare_usd, 0.5) AS median, count(*) AS n
        FROM valid_fares GROUP BY ALL HAVING n > 100
    ) USING (route_origin, route_dest, departure_quarter, carrier)
)
SELECT *,
       (baseline_median_usd - price_usd) / nullif(baseline_median_usd, 0) AS deal_score,
       price_usd <= 0.85 * nullif(baseline_median_usd, 0)::DECIMAL(30, 2) AS is_deal
FROM chosen
