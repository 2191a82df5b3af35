-- uses: staged_snapshots
SELECT *,
       lag(polled_at) OVER polls AS previous_polled_at,
       lag(price_usd) OVER polls AS previous_price_usd,
       (price_usd - previous_price_usd)::DECIMAL(18, 2) AS change_usd,
       change_usd / nullif(previous_price_usd, 0) AS change_ratio,
       price_usd < min(price_usd) OVER (polls ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS is_new_low
FROM (
    SELECT route_origin, route_dest, carrier, cabin_class, departure_date, polled_at,
           min(price_usd) AS price_usd
    FROM staged_snapshots
    GROUP BY ALL
)
WINDOW polls AS (
    PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date ORDER BY polled_at
)
QUALIFY price_usd <> previous_price_usd
