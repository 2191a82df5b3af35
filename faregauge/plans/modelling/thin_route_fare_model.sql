-- uses: valid_fares
WITH usable AS (
    SELECT * RENAME (quarter AS quarter_bucket) FROM valid_fares
    WHERE quarter BETWEEN 1 AND 4 AND distance_miles > 0 AND fare_usd > 0
),
laws AS (
    SELECT quarter_bucket,
           regr_intercept(ln(fare_usd), ln(distance_miles)) AS intercept,
           regr_slope(ln(fare_usd), ln(distance_miles)) AS slope
    FROM usable
    GROUP BY ALL
    HAVING count(DISTINCT distance_miles) > 1
),
thin AS (
    SELECT route_origin, route_dest, quarter_bucket,
           count(*) AS sample_size,
           quantile_disc(distance_miles, 0.5) AS median_distance_miles,
           quantile_disc(fare_usd, 0.5) AS median_fare_usd
    FROM usable
    GROUP BY ALL
    HAVING sample_size <= 100
)
SELECT thin.*, exp(intercept + slope * ln(median_distance_miles)) model_fare_usd, intercept, slope
FROM thin LEFT JOIN laws USING (quarter_bucket)
