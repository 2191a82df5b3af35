-- uses: deal_scores, incremental_baselines
SELECT snapshot_id, polled_at, s.route_origin, s.route_dest, carrier, cabin_class, departure_date,
       price_usd,
       previous_median_usd AS old_median_usd,
       baseline_median_usd AS new_median_usd,
       (old_median_usd - price_usd) / nullif(old_median_usd, 0) AS old_deal_score,
       deal_score AS new_deal_score,
       price_usd <= 0.85 * nullif(old_median_usd, 0)::DECIMAL(30, 2) AS old_is_deal,
       is_deal AS new_is_deal,
       CASE WHEN new_is_deal AND old_is_deal IS NOT TRUE THEN 'gained'
            WHEN old_is_deal AND new_is_deal IS NOT TRUE THEN 'lost'
            ELSE 'none' END AS flag_change
FROM deal_scores s
JOIN incremental_baselines b ON b.route_origin = s.route_origin AND b.route_dest = s.route_dest
    AND b.quarter_bucket = s.departure_quarter
WHERE previous_median_usd IS DISTINCT FROM baseline_median_usd
