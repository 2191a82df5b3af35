-- uses: daily_prices
WITH RECURSIVE steps AS (
    SELECT d.route_origin, d.route_dest,
           0::BIGINT AS horizon_days,
           max(d.day) AS forecast_date,
           arg_max(d.price, d.day)::DOUBLE AS forecast_usd,
           regr_intercept(d.price, p.price) AS intercept,
           regr_slope(d.price, p.price) AS slope,
           count(p.price) AS pair_count
    FROM daily_prices d
    LEFT JOIN daily_prices p
        ON p.route_origin = d.route_origin AND p.route_dest = d.route_dest AND p.day = d.day - 1
    GROUP BY d.route_origin, d.route_dest
    HAVING pair_count >= 7 AND count(DISTINCT p.price) > 1
    UNION ALL
    SELECT route_origin, route_dest, horizon_days + 1, forecast_date + 1,
           intercept + slope * forecast_usd, intercept, slope, pair_count
    FROM steps
    WHERE horizon_days < 7
)
SELECT * FROM steps WHERE horizon_days > 0
