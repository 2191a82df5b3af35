-- uses: staged_snapshots
SELECT route_origin, route_dest, timezone('UTC', polled_at)::DATE AS day,
       quantile_disc(price_usd, 0.5) AS price
FROM staged_snapshots
WHERE cabin_class = 'economy'
GROUP BY ALL
