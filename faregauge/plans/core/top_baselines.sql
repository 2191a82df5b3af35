-- uses: route_baselines
SELECT row_number() OVER (
           ORDER BY total_passengers DESC, route_origin, route_dest, quarter_bucket) AS volume_rank,
       route_origin, route_dest, quarter_bucket,
       median_fare_usd, p25_fare_usd, p75_fare_usd, sample_size, total_passengers,
       format('{}-{} Q{}: ${} (p25: ${}, p75: ${}) | {:,} samples, {:,} passengers',
              route_origin, route_dest, quarter_bucket,
              round_even(median_fare_usd::DOUBLE, 0)::BIGINT,
              round_even(p25_fare_usd::DOUBLE, 0)::BIGINT,
              round_even(p75_fare_usd::DOUBLE, 0)::BIGINT,
              sample_size, total_passengers) AS report_line
FROM route_baselines
WHERE sample_size > 100
QUALIFY volume_rank <= 10
