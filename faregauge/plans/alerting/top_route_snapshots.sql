-- uses: staged_snapshots, top_routes
SELECT * FROM staged_snapshots SEMI JOIN top_routes USING (route_origin, route_dest)
