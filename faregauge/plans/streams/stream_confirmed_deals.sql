-- uses: scored_deliveries
SELECT *,
       lead(polled_at) OVER polls AS confirmed_at,
       lead(price_usd) OVER polls AS confirmed_price_usd
FROM (
    SELECT route_origin, route_dest, carrier, cabin_class, departure_date, polled_at,
           min(price_usd) AS price_usd, baseline_median_usd
    FROM scored_deliveries
    WHERE is_deal
    GROUP BY ALL
)
WINDOW polls AS (
    PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date ORDER BY polled_at
)
QUALIFY confirmed_at <= polled_at + INTERVAL 24 HOURS
