-- uses: valid_fares
WITH marked AS (
    SELECT *, year = max(year) OVER (PARTITION BY route_origin, route_dest, quarter) AS is_latest
    FROM valid_fares
    WHERE year IS NOT NULL
),
shares AS (
    SELECT *,
           count(*) FILTER (is_latest) OVER up_to / count(*) FILTER (is_latest) OVER market
               - count(*) FILTER (NOT is_latest) OVER up_to
                 / count(*) FILTER (NOT is_latest) OVER market AS gap
    FROM marked
    WINDOW market AS (PARTITION BY route_origin, route_dest, quarter),
           up_to AS (PARTITION BY route_origin, route_dest, quarter ORDER BY fare_usd)
)
SELECT route_origin, route_dest, quarter AS quarter_bucket,
       max(year) AS latest_year,
       count(*) FILTER (is_latest) AS latest_count,
       count(*) FILTER (NOT is_latest) AS earlier_count,
       quantile_disc(fare_usd, 0.5) FILTER (is_latest) AS latest_median_usd,
       quantile_disc(fare_usd, 0.5) FILTER (NOT is_latest) AS earlier_median_usd,
       max(abs(gap)) AS ks_distance
FROM shares
GROUP BY ALL
HAVING count(*) > 100 AND count(DISTINCT year) > 1
