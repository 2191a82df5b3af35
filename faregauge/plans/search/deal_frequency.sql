-- uses: deal_scores
SELECT route_origin, route_dest,
       count(*) AS snapshot_count,
       count(is_deal) AS scored_count,
       count(*) FILTER (is_deal) AS deal_count,
       deal_count / nullif(scored_count, 0) AS deal_rate,
       max(deal_score) AS best_deal_score,
       count(DISTINCT timezone('UTC', polled_at)::DATE) AS poll_days,
       count(DISTINCT timezone('UTC', polled_at)::DATE) FILTER (is_deal) AS deal_days
FROM deal_scores
GROUP BY route_origin, route_dest
