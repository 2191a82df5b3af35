-- uses: segmented_scores
SELECT route_origin, route_dest, departure_quarter, cabin_class, departure_weekday, lead_from_days,
       count(*) AS snapshot_count,
       quantile_disc(price_usd, 0.5) AS segment_median_usd,
       if(snapshot_count > 100, segment_median_usd, max(baseline_median_usd)) AS baseline_usd,
       CASE WHEN snapshot_count > 100 THEN 'segment'
            WHEN baseline_usd IS NOT NULL THEN 'route'
            ELSE 'none' END AS baseline_level
FROM segmented_scores
WHERE departure_date IS NOT NULL AND days_to_departure >= 0
GROUP BY route_origin, route_dest, departure_quarter, cabin_class, departure_weekday, lead_from_days
