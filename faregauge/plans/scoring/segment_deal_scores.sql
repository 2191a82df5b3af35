-- uses: segmented_scores
WITH with_segment AS (
    SELECT *,
           CASE WHEN departure_date IS NOT NULL AND days_to_departure >= 0
                     AND count(*) OVER segment > 100
                THEN quantile_disc(price_usd, 0.5) OVER segment END AS segment_median
    FROM segmented_scores
    WINDOW segment AS (PARTITION BY route_origin, route_dest, departure_quarter, cabin_class,
                                    departure_weekday, lead_from_days)
)
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date,
       price_usd, days_to_departure,
       CASE WHEN segment_median IS NOT NULL THEN 'segment'
            WHEN baseline_median_usd IS NOT NULL THEN 'route'
            ELSE 'none' END AS baseline_level,
       coalesce(segment_median, baseline_median_usd) AS baseline_usd,
       (baseline_usd - price_usd) / nullif(baseline_usd, 0) AS deal_score,
       price_usd <= 0.85 * nullif(baseline_usd, 0)::DECIMAL(30, 2) AS is_deal,
       with_segment.is_deal AS route_is_deal
FROM with_segment
