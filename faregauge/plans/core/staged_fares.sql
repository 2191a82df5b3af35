-- uses: valid_fares
SELECT md5(concat_ws('-',
           coalesce(year::VARCHAR, '_null_'), coalesce(quarter::VARCHAR, '_null_'),
           route_origin, route_dest, coalesce(carrier, '_null_'),
           row_number() OVER by_price)) AS fare_id,
       *
FROM valid_fares
WINDOW by_price AS (
    PARTITION BY year, quarter, route_origin, route_dest, carrier
    ORDER BY fare_usd, passengers, distance_miles NULLS LAST, airline_id NULLS LAST, loaded_at
)
