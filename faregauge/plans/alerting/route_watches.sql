SELECT watch_id, channel,
       least(origin, dest) AS route_origin,
       greatest(origin, dest) AS route_dest,
       added_at,
       coalesce(removed_at, 'infinity') AS removed_at
FROM route_watchlist
WHERE origin <> dest
