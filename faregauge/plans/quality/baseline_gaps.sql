-- uses: deal_scores
SELECT route_origin, route_dest, departure_quarter,
       CASE WHEN departure_date IS NULL THEN 'no_departure_date'
            WHEN has_history IS NULL THEN 'no_route_history'
            WHEN baseline_median_usd IS NULL THEN 'no_quarter_history'
            ELSE 'zero_median' END AS cause,
       count(*) AS snapshot_count,
       min(polled_at) AS first_polled_at,
       max(polled_at) AS last_polled_at
FROM deal_scores
LEFT JOIN (SELECT DISTINCT route_origin, route_dest, true AS has_history FROM valid_fares)
    USING (route_origin, route_dest)
WHERE deal_score IS NULL
GROUP BY ALL
