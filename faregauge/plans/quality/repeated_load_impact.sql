-- uses: valid_fares, repeated_fare_loads
SELECT route_origin, route_dest, quarter AS quarter_bucket,
       count(*) AS sample_size,
       quantile_disc(fare_usd, 0.5) AS median_fare_usd,
       count(*) FILTER (NOT is_repeat) AS corrected_sample_size,
       quantile_disc(fare_usd, 0.5) FILTER (NOT is_repeat) AS corrected_median_usd,
       corrected_median_usd / nullif(median_fare_usd, 0) - 1 AS median_shift
FROM valid_fares JOIN repeated_fare_loads USING (loaded_at)
GROUP BY route_origin, route_dest, quarter
HAVING bool_or(is_repeat)
