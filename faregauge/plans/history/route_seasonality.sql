-- uses: route_baselines
SELECT route_origin, route_dest, quarter_bucket, sample_size, median_fare_usd, route_median_usd,
       median_fare_usd / nullif(route_median_usd, 0) AS seasonal_index,
       median_fare_usd = max(median_fare_usd) OVER route AS is_peak,
       median_fare_usd = min(median_fare_usd) OVER route AS is_low
FROM route_baselines
JOIN (
    SELECT route_origin, route_dest, quantile_disc(fare_usd, 0.5) AS route_median_usd
    FROM valid_fares WHERE quarter BETWEEN 1 AND 4 GROUP BY ALL
) USING (route_origin, route_dest)
WHERE quarter_bucket BETWEEN 1 AND 4
WINDOW route AS (PARTITION BY route_origin, route_dest)
