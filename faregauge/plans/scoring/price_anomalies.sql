-- uses: deal_scores
WITH fenced AS (
    SELECT *,
           baseline_p75_usd::DECIMAL(30, 2) - baseline_p25_usd AS iqr,
           baseline_p25_usd - 1.5 * iqr AS low_fence,
           baseline_p75_usd + 1.5 * iqr AS high_fence
    FROM deal_scores
)
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date,
       price_usd, baseline_p25_usd, baseline_p75_usd, baseline_sample_size,
       if(price_usd < low_fence, 'low', 'high') AS direction,
       if(price_usd < low_fence, low_fence, high_fence)::DECIMAL(21, 3) AS fence_usd,
       greatest(baseline_p25_usd - price_usd, price_usd - baseline_p75_usd) / nullif(iqr, 0)
           AS iqr_distance
FROM fenced
WHERE price_usd NOT BETWEEN low_fence AND high_fence
