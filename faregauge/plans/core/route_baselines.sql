-- uses: valid_fares
SELECT md5(concat_ws('-', route_origin, route_dest, coalesce(quarter::VARCHAR, '_null_')))
           AS baseline_id,
       route_origin, route_dest, quarter AS quarter_bucket,
       quantile_disc(fare_usd, 0.25) AS p25_fare_usd,
       quantile_disc(fare_usd, 0.5) AS median_fare_usd,
       quantile_disc(fare_usd, 0.75) AS p75_fare_usd,
       count(*) AS sample_size,
       sum(passengers)::BIGINT AS total_passengers,
       min(year) AS earliest_year,
       max(year) AS latest_year
FROM valid_fares
GROUP BY route_origin, route_dest, quarter
