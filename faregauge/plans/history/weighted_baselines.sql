-- uses: valid_fares
SELECT route_origin, route_dest, quarter AS quarter_bucket,
       sum(passengers)::BIGINT AS total_passengers,
       min(fare_usd) FILTER (carried >= 0.25 * total) AS weighted_p25_usd,
       min(fare_usd) FILTER (carried >= 0.5 * total) AS weighted_median_usd,
       min(fare_usd) FILTER (carried >= 0.75 * total) AS weighted_p75_usd,
       quantile_disc(fare_usd, 0.5) AS median_fare_usd,
       weighted_median_usd / nullif(median_fare_usd, 0) - 1 AS median_shift
FROM (
    SELECT *,
           sum(passengers) OVER market AS total,
           sum(passengers) OVER (market ORDER BY fare_usd) AS carried
    FROM valid_fares
    WINDOW market AS (PARTITION BY route_origin, route_dest, quarter)
)
GROUP BY route_origin, route_dest, quarter
