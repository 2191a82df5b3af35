-- uses: scored_deliveries
WITH accepted AS (
    SELECT * FROM scored_deliveries
    WHERE deal_score IS NOT NULL
    QUALIFY (polled_at > max(polled_at) OVER (
        PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date
        ORDER BY delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
)
SELECT delivery_id, snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class,
       departure_date, price_usd,
       lag(price_usd) OVER deliveries AS previous_price_usd,
       deal_score,
       if(is_deal, 'opened', 'closed') AS crossing
FROM accepted
WINDOW deliveries AS (
    PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date ORDER BY delivery_id
)
QUALIFY is_deal <> lag(is_deal, 1, false) OVER deliveries
