-- uses: route_baselines
WITH earlier AS (
    SELECT route_origin, route_dest, quarter, quantile_disc(fare_usd, 0.5) AS median, count(*) AS n
    FROM valid_fares
    WHERE timezone('UTC', loaded_at)::DATE
          < (SELECT timezone('UTC', max(loaded_at))::DATE FROM fares_historical)
    GROUP BY ALL
)
SELECT b.*,
       CASE WHEN n IS NULL THEN 'added' WHEN n = sample_size THEN 'untouched' ELSE 'updated' END
           AS change_kind,
       median AS previous_median_usd,
       sample_size - coalesce(n, 0) AS new_fare_count
FROM route_baselines b
LEFT JOIN earlier e ON e.route_origin = b.route_origin AND e.route_dest = b.route_dest
    AND e.quarter IS NOT DISTINCT FROM b.quarter_bucket
