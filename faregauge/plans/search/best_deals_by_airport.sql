-- uses: current_prices
WITH clock AS (SELECT max(polled_at) FROM price_snapshots),
best AS (
    SELECT * FROM current_prices
    WHERE is_deal
      AND polled_at >= (FROM clock) - INTERVAL 24 HOURS
      AND departure_date >= timezone('UTC', (FROM clock))::DATE
    QUALIFY row_number() OVER (
        PARTITION BY route_origin, route_dest
        ORDER BY deal_score DESC, departure_date, carrier, cabin_class) = 1
),
listed AS (
    SELECT route_origin AS airport, route_dest AS other_airport, * FROM best
    UNION ALL
    SELECT route_dest, route_origin, * FROM best
)
SELECT airport,
       row_number() OVER (PARTITION BY airport ORDER BY deal_score DESC, other_airport) deal_rank,
       other_airport, carrier, cabin_class, departure_date, polled_at, price_usd,
       baseline_median_usd, deal_score
FROM listed
QUALIFY deal_rank <= 5
