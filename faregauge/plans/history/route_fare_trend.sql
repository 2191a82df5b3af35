-- uses: valid_fares
WITH quarters AS (
    SELECT route_origin, route_dest, year, quarter,
           count(*) AS sample_size,
           sum(passengers)::BIGINT AS total_passengers,
           quantile_disc(fare_usd, 0.5) AS median_fare_usd
    FROM valid_fares
    WHERE year IS NOT NULL AND quarter BETWEEN 1 AND 4
    GROUP BY ALL
)
SELECT q.*,
       p.median_fare_usd AS prior_median_usd,
       p.total_passengers AS prior_passengers,
       q.median_fare_usd / nullif(p.median_fare_usd, 0) - 1 AS fare_change,
       q.total_passengers / p.total_passengers - 1 AS passenger_change
FROM quarters q
LEFT JOIN quarters p ON p.route_origin = q.route_origin AND p.route_dest = q.route_dest
    AND p.quarter = q.quarter AND p.year = q.year - 1
