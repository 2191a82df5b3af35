WITH spanned AS (
    SELECT *,
           to_timestamp((floor(epoch(received_at) / 21600) - unnest([0, 1, 2, 3])) * 21600)
               AS span_start,
           (epoch_us(received_at) - epoch_us(polled_at)) / 1e6 AS delay
    FROM snapshot_deliveries
)
SELECT span_start,
       span_start + INTERVAL 24 HOURS AS span_end,
       count(*) AS delivery_count,
       count(*) FILTER ((isfinite(price_usd) AND price_usd > 0 AND price_usd < 1e16
           AND origin <> dest) IS NOT TRUE) AS invalid_count,
       count(*) FILTER (delay > 21600) AS late_count,
       late_count / delivery_count AS late_share,
       avg(delay) AS mean_delay_seconds,
       max(delay) AS max_delay_seconds
FROM spanned
GROUP BY span_start
