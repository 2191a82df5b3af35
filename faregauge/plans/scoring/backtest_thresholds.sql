-- uses: point_in_time_scores
WITH hindsight AS (
    SELECT *,
           min(price_usd) OVER (
               PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date
               ORDER BY epoch_us(polled_at) RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS later_low
    FROM point_in_time_scores
)
SELECT threshold,
       (SELECT count(deal_score) FROM hindsight) AS scored_count,
       count(price_usd) AS flagged_count,
       count(later_low) AS judged_count,
       count(*) FILTER (later_low >= price_usd) AS hit_count,
       hit_count / nullif(judged_count, 0) AS hit_rate,
       avg(greatest(price_usd - later_low, 0)) FILTER (later_low IS NOT NULL) AS mean_regret_usd
FROM (SELECT (unnest(range(1, 7)) * 0.05)::DECIMAL(4, 2) AS threshold)
LEFT JOIN hindsight ON deal_score IS NOT NULL
    AND price_usd <= (1 - threshold) * baseline_median_usd::DECIMAL(30, 2)
GROUP BY threshold
