-- uses: deal_scores
WITH aged AS (
    SELECT *,
           floor(epoch(polled_at) / 21600) = floor(epoch(max(polled_at) OVER route) / 21600)
               AS is_current,
           timezone('UTC', max(polled_at) OVER route)::DATE - timezone('UTC', polled_at)::DATE
               AS age
    FROM deal_scores
    WINDOW route AS (PARTITION BY route_origin, route_dest)
)
SELECT route_origin, route_dest,
       count(*) FILTER (is_current) OVER route AS offer_count,
       departure_date, carrier, cabin_class, polled_at, price_usd,
       baseline_median_usd, deal_score, is_deal,
       count(*) OVER route AS history_count,
       min(price_usd) OVER route AS history_low_usd,
       quantile_disc(price_usd, 0.5) OVER route AS history_median_usd,
       max(price_usd) OVER route AS history_high_usd
FROM aged
WHERE age <= 29
WINDOW route AS (PARTITION BY route_origin, route_dest)
QUALIFY row_number() OVER (
    route ORDER BY is_current DESC, price_usd, departure_date, carrier, cabin_class, polled_at) = 1
