-- uses: staged_snapshots, valid_deliveries, load_snapshots
WITH valid AS (
    SELECT timezone('UTC', polled_at)::DATE AS poll_date, route_origin, route_dest, price_usd
    FROM (FROM staged_snapshots UNION ALL BY NAME FROM valid_deliveries)
), newest AS (
    SELECT timezone('UTC', max(polled_at))::DATE AS newest_date FROM load_snapshots
)
SELECT poll_date, route_origin, route_dest,
       CASE WHEN poll_date > newest_date - 30 THEN 'raw' ELSE 'summary' END AS stored_as,
       count(*) AS snapshot_count,
       min(price_usd) AS low_price_usd,
       max(price_usd) AS high_price_usd,
       avg(price_usd) AS mean_price_usd
FROM valid, newest
GROUP BY ALL
