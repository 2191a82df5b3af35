-- uses: staged_snapshots, route_baselines, route_watches
WITH clock AS (SELECT max(polled_at) FROM price_snapshots),
watched AS (
    SELECT route_origin, route_dest, count(*) AS watch_count
    FROM route_watches
    WHERE added_at <= (FROM clock) AND (FROM clock) < removed_at
    GROUP BY ALL
),
polls AS (
    SELECT route_origin, route_dest, max(polled_at) AS last_polled_at
    FROM staged_snapshots GROUP BY ALL
),
history AS (
    SELECT route_origin, route_dest, count(*) AS quarters
    FROM route_baselines WHERE quarter_bucket BETWEEN 1 AND 4 GROUP BY ALL
)
SELECT watched.*, last_polled_at,
       CASE WHEN last_polled_at IS NULL THEN 'never'
            WHEN last_polled_at < (FROM clock) - INTERVAL 12 HOURS THEN 'stale'
            ELSE 'fresh' END AS poll_status,
       coalesce(quarters, 0) AS baseline_quarters
FROM watched
LEFT JOIN polls USING (route_origin, route_dest)
LEFT JOIN history USING (route_origin, route_dest)
