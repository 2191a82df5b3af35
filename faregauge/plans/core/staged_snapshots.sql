SELECT snapshot_id, polled_at,
       least(origin, dest) AS route_origin,
       greatest(origin, dest) AS route_dest,
       carrier, cabin_class,
       TRY_CAST(price_usd::VARCHAR AS DECIMAL(18, 2)) AS price_usd,
       seats_remaining, departure_date, days_to_departure
FROM price_snapshots
WHERE isfinite(price_usd) AND price_usd > 0 AND price_usd < 1e16 AND origin <> dest
