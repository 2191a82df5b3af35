-- uses: deal_scores
WITH days AS (
    SELECT timezone('UTC', polled_at)::DATE AS poll_date, carrier,
           count(*) AS scored_count,
           quantile_disc(round(price_usd::DOUBLE * 100) / round(baseline_median_usd::DOUBLE * 100),
                         0.5) AS median_ratio
    FROM deal_scores
    WHERE deal_score IS NOT NULL AND cabin_class = 'economy'
    GROUP BY ALL
),
compared AS (
    SELECT *,
           (SELECT quantile_disc(earlier.median_ratio, 0.5) FROM days earlier
            WHERE earlier.carrier IS NOT DISTINCT FROM today.carrier
              AND today.poll_date - earlier.poll_date BETWEEN 1 AND 7) AS usual_ratio
    FROM days today
)
SELECT *,
       CASE WHEN usual_ratio IS NULL THEN 'unknown'
            WHEN median_ratio > 2 * usual_ratio THEN 'high'
            WHEN median_ratio < usual_ratio / 2 THEN 'low'
            ELSE 'normal' END AS status
FROM compared
