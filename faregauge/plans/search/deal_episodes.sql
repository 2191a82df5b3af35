-- uses: deal_scores
WITH seen AS (
    SELECT route_origin, route_dest, carrier, cabin_class, departure_date, polled_at,
           min(price_usd) AS price,
           arg_min(deal_score, price_usd) AS score,
           arg_min(is_deal, price_usd) AS is_deal
    FROM deal_scores
    WHERE deal_score IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, count(*) FILTER (NOT is_deal) OVER polls AS run, lead(polled_at) OVER polls AS next_at
    FROM seen
    WINDOW polls AS (PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date
                     ORDER BY polled_at)
)
SELECT route_origin, route_dest, carrier, cabin_class, departure_date,
       min(polled_at) AS started_at,
       max(polled_at) AS last_seen_at,
       last(next_at ORDER BY polled_at) AS ended_at,
       count(*) AS observation_count,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
       min(price) AS low_price_usd,
       max(score) AS best_deal_score
FROM runs
WHERE is_deal
GROUP BY route_origin, route_dest, carrier, cabin_class, departure_date, run
