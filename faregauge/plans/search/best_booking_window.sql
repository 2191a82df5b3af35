-- uses: staged_snapshots
WITH bucketed AS (
    SELECT *,
           quantile_disc(price_usd, 0.5) OVER (PARTITION BY route_origin, route_dest) route_median
    FROM staged_snapshots
    JOIN (VALUES (0, 6), (7, 13), (14, 29), (30, 59), (60, 119), (120, NULL)) AS edges (low, high)
        ON days_to_departure >= low AND (days_to_departure <= high OR high IS NULL)
),
buckets AS (
    SELECT route_origin, route_dest,
           low::BIGINT AS lead_from_days,
           high::BIGINT AS lead_to_days,
           quantile_disc(price_usd, 0.5) AS median_price_usd,
           count(*) AS snapshot_count,
           route_median AS route_median_usd
    FROM bucketed
    GROUP BY ALL
)
SELECT *,
       1 - median_price_usd / nullif(route_median_usd, 0) AS saving,
       count(*) OVER route AS bucket_count
FROM buckets
WINDOW route AS (PARTITION BY route_origin, route_dest)
QUALIFY row_number() OVER (route ORDER BY median_price_usd, lead_from_days) = 1
