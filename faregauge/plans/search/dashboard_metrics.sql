-- uses: deal_scores
SELECT week_start, carrier, cabin_class,
       grouping(week_start) = 1 AS all_weeks,
       grouping(carrier) = 1 AS all_carriers,
       grouping(cabin_class) = 1 AS all_cabins,
       count(*) AS snapshot_count,
       count(DISTINCT (route_origin, route_dest)) AS route_count,
       count(deal_score) AS scored_count,
       count(*) FILTER (is_deal) AS deal_count,
       deal_count / nullif(scored_count, 0) AS deal_rate,
       quantile_disc(price_usd, 0.5) AS median_price_usd
FROM (SELECT *, date_trunc('week', timezone('UTC', polled_at))::DATE AS week_start FROM deal_scores)
GROUP BY CUBE (week_start, carrier, cabin_class)
HAVING snapshot_count > 0
