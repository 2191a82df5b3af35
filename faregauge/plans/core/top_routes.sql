-- uses: route_baselines
SELECT row_number() OVER (ORDER BY total_passengers DESC, route_origin, route_dest) AS volume_rank,
       *
FROM (
    SELECT route_origin, route_dest,
           first(median_fare_usd ORDER BY total_passengers DESC, quarter_bucket DESC NULLS LAST)
               AS median_fare_usd,
           sum(total_passengers)::BIGINT AS total_passengers
    FROM route_baselines
    WHERE sample_size > 100
    GROUP BY ALL
)
QUALIFY volume_rank <= 10
