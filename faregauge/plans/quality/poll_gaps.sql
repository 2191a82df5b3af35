-- uses: staged_snapshots
WITH polled AS (
    SELECT DISTINCT route_origin, route_dest, floor(epoch(polled_at) / 21600)::BIGINT AS period
    FROM staged_snapshots
),
due AS (
    SELECT route_origin, route_dest, max(period) AS last_polled,
           unnest(generate_series(min(period), (SELECT max(period) FROM polled))) AS period
    FROM polled
    GROUP BY route_origin, route_dest
),
missed AS (
    SELECT *, period - row_number() OVER (PARTITION BY route_origin, route_dest ORDER BY period) run
    FROM due ANTI JOIN polled USING (route_origin, route_dest, period)
)
SELECT route_origin, route_dest,
       to_timestamp(min(period) * 21600) AS gap_start,
       to_timestamp((max(period) + 1) * 21600) AS gap_end,
       count(*) AS missed_polls,
       max(period) > max(last_polled) AS is_open
FROM missed
GROUP BY route_origin, route_dest, run
