-- uses: price_drop_events
WITH alerts AS (
    SELECT * EXCLUDE (saving_usd)
    FROM price_drop_events
    WHERE snapshot_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id
        ORDER BY polled_at, price_usd, route_origin, route_dest, carrier, cabin_class,
                 departure_date) = 1
)
SELECT row_number() OVER (ORDER BY polled_at DESC, snapshot_id) AS feed_rank, *
FROM alerts
WHERE polled_at >= (SELECT max(polled_at) FROM price_snapshots) - INTERVAL 168 HOURS
QUALIFY feed_rank <= 50
