-- uses: valid_fares, staged_snapshots
WITH polled AS (SELECT *, quarter(departure_date) AS quarter FROM staged_snapshots),
compared AS (
    SELECT route_origin, route_dest, quarter, price_usd,
           count(*) AS fares,
           count(*) FILTER (fare_usd > price_usd) AS dearer,
           count(*) FILTER (fare_usd = price_usd) AS equal
    FROM (SELECT DISTINCT route_origin, route_dest, quarter, price_usd FROM polled)
    JOIN valid_fares USING (route_origin, route_dest, quarter)
    GROUP BY ALL
)
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date,
       price_usd,
       coalesce(fares, 0) AS history_count,
       coalesce(dearer, 0) AS dearer_count,
       coalesce(equal, 0) AS equal_count,
       dearer / fares AS dearer_share
FROM polled LEFT JOIN compared USING (route_origin, route_dest, quarter, price_usd)
