-- uses: valid_fares
SELECT l.route_origin, l.route_dest, l.quarter AS quarter_bucket, l.loaded_at AS valid_from,
       quantile_disc(fare_usd, [0.25, 0.5, 0.75]) AS quartiles,
       count(*) AS sample_size
FROM (SELECT DISTINCT route_origin, route_dest, quarter, loaded_at FROM valid_fares) l
JOIN valid_fares f ON f.route_origin = l.route_origin AND f.route_dest = l.route_dest
    AND f.quarter IS NOT DISTINCT FROM l.quarter AND f.loaded_at <= l.loaded_at
GROUP BY ALL
