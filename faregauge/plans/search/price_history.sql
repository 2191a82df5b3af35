-- uses: staged_snapshots
SELECT route_origin, route_dest,
       to_timestamp(floor(epoch(polled_at) / 21600) * 21600) AS period_start,
       period_start + INTERVAL 6 HOURS AS period_end,
       count(*) AS snapshot_count,
       min(price_usd) AS low_price_usd,
       quantile_disc(price_usd, 0.5) AS median_price_usd,
       max(price_usd) AS high_price_usd
FROM staged_snapshots
GROUP BY ALL
