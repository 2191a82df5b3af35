-- uses: staged_snapshots, route_watches
SELECT *
FROM staged_snapshots s
SEMI JOIN route_watches w ON w.route_origin = s.route_origin AND w.route_dest = s.route_dest
    AND added_at <= polled_at AND polled_at < removed_at
