-- uses: deal_scores
SELECT timezone('UTC', polled_at)::DATE AS poll_date, route_origin, route_dest,
       count(*) AS row_count,
       count(deal_score) AS scored_count,
       count(*) FILTER (is_deal) AS deal_count,
       min(price_usd) AS low_price_usd
FROM deal_scores
GROUP BY ALL
