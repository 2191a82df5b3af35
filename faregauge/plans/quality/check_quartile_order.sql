-- uses: route_baselines
SELECT route_origin, route_dest, quarter_bucket,
       p25_fare_usd, median_fare_usd, p75_fare_usd, sample_size,
       CASE WHEN p25_fare_usd = p75_fare_usd THEN 'both'
            WHEN p25_fare_usd = median_fare_usd THEN 'lower'
            ELSE 'upper' END AS violation,
       sample_size > 100 AS is_well_sampled
FROM route_baselines
WHERE NOT (p25_fare_usd < median_fare_usd AND median_fare_usd < p75_fare_usd)
