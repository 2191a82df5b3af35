-- uses: deal_scores, merge_scores
WITH earlier_events AS (
    SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date,
           price_usd, baseline_median_usd, deal_score
    FROM deal_scores
    WHERE is_deal
), later_events AS (
    SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date,
           price_usd, baseline_median_usd, deal_score
    FROM merge_scores
    WHERE is_deal
    EXCEPT ALL
    FROM earlier_events
), reports AS (
    SELECT 'top_deals' AS report_name, *,
           row_number() OVER (
               ORDER BY deal_score DESC NULLS LAST, snapshot_id, route_origin, route_dest, carrier,
                        departure_date, days_to_departure, price_usd) AS deal_rank
    FROM merge_scores
    WHERE baseline_median_usd IS NOT NULL
    QUALIFY deal_rank <= 20
    UNION ALL BY NAME
    SELECT 'current_prices' AS report_name, *
    FROM merge_scores
    QUALIFY row_number() OVER (
        PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date
        ORDER BY polled_at DESC, price_usd, snapshot_id NULLS LAST, seats_remaining NULLS LAST) = 1
    UNION ALL BY NAME
    SELECT 'price_drop_events' AS report_name, *
    FROM (FROM earlier_events UNION ALL FROM later_events)
)
SELECT report_name, deal_rank, snapshot_id, route_origin, route_dest, carrier, departure_date,
       price_usd, baseline_median_usd, deal_score
FROM reports
