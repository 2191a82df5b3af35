-- uses: deal_scores, route_watches
SELECT watch_id, timezone('UTC', polled_at)::DATE AS alert_date, channel, route_origin, route_dest,
       count(*) AS deal_count,
       min(polled_at) AS first_polled_at,
       min(price_usd) AS low_price_usd,
       max(deal_score) AS best_deal_score
FROM deal_scores JOIN route_watches USING (route_origin, route_dest)
WHERE is_deal AND added_at <= polled_at AND polled_at < removed_at
GROUP BY ALL
