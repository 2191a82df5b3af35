-- uses: valid_fares
WITH carriers AS (
    SELECT route_origin, route_dest, carrier,
           count(*) AS sample_size,
           sum(passengers)::BIGINT AS total_passengers,
           quantile_disc(fare_usd, 0.5) AS median_fare_usd
    FROM valid_fares GROUP BY ALL
),
routes AS (
    SELECT route_origin, route_dest,
           sum(passengers) AS route_passengers,
           quantile_disc(fare_usd, 0.5) AS route_median_usd
    FROM valid_fares GROUP BY ALL
)
SELECT carriers.*, route_median_usd,
       median_fare_usd / nullif(route_median_usd, 0) - 1 AS premium,
       total_passengers / route_passengers AS passenger_share,
       dense_rank() OVER (PARTITION BY route_origin, route_dest ORDER BY median_fare_usd) price_rank
FROM carriers JOIN routes USING (route_origin, route_dest)
