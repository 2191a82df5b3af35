-- uses: deal_scores
WITH ranked AS (
    SELECT row_number() OVER (
               ORDER BY deal_score DESC NULLS LAST, snapshot_id, route_origin, route_dest, carrier,
                        departure_date, days_to_departure, price_usd) AS deal_rank,
           snapshot_id, route_origin, route_dest, carrier, departure_date, days_to_departure,
           price_usd, baseline_median_usd, deal_score, is_deal
    FROM deal_scores
    WHERE baseline_median_usd IS NOT NULL
    QUALIFY deal_rank <= 20
)
SELECT *,
       route_origin || '-' || route_dest AS route_label,
       '$' || round_even(price_usd::DOUBLE, 0)::BIGINT AS price_label,
       '$' || round_even(baseline_median_usd::DOUBLE, 0)::BIGINT AS baseline_label,
       (round_even(round(deal_score * 1000, 9), 0)::HUGEINT * 0.1) || '%' AS score_label,
       CASE WHEN is_deal THEN '✓ DEAL' ELSE '' END AS deal_label
FROM ranked
