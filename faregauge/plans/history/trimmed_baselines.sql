-- uses: valid_fares
WITH RECURSIVE passes AS (
    SELECT route_origin, route_dest, quarter, fare_usd::DECIMAL(30, 2) AS fare, 0 AS pass
    FROM valid_fares
    UNION ALL
    SELECT route_origin, route_dest, quarter, fare, pass + 1
    FROM (
        SELECT *,
               quantile_disc(fare, 0.25) OVER market AS p25,
               quantile_disc(fare, 0.75) OVER market AS p75
        FROM passes
        WHERE pass < 5
        WINDOW market AS (PARTITION BY route_origin, route_dest, quarter)
    )
    WHERE fare BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY route_origin, route_dest, quarter, pass) AS n FROM passes
)
SELECT route_origin, route_dest, quarter AS quarter_bucket,
       max(n) AS sample_size,
       min(n) AS kept_count,
       count(DISTINCT n) - 1 AS trim_rounds,
       (min(fare) FILTER (pass = 5))::DECIMAL(18, 2) AS low_fare_usd,
       (quantile_disc(fare, 0.5) FILTER (pass = 5))::DECIMAL(18, 2) AS median_fare_usd,
       (max(fare) FILTER (pass = 5))::DECIMAL(18, 2) AS high_fare_usd,
       avg(fare) FILTER (pass = 5) AS mean_fare_usd
FROM sized
GROUP BY ALL
