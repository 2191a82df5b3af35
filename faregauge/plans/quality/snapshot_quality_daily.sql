-- uses: deal_scores
WITH judged AS (
    SELECT timezone('UTC', polled_at)::DATE AS poll_date,
           CASE WHEN (isfinite(price_usd) AND price_usd > 0 AND price_usd < 1e16)
                    IS NOT TRUE THEN 'price'
                WHEN origin IS NULL OR dest IS NULL THEN 'missing'
                WHEN origin = dest THEN 'same' END AS reject
    FROM price_snapshots
    WHERE reject IS NOT NULL
    UNION ALL BY NAME
    SELECT timezone('UTC', polled_at)::DATE AS poll_date,
           snapshot_id IS NULL AS null_id,
           days_to_departure <> departure_date - poll_date AS wrong_lead,
           deal_score IS NULL AS unscored
    FROM deal_scores
)
SELECT poll_date,
       count(*) AS row_count,
       count(*) FILTER (reject = 'price') AS bad_price_count,
       count(*) FILTER (reject = 'missing') AS missing_airport_count,
       count(*) FILTER (reject = 'same') AS same_airport_count,
       count(*) FILTER (reject IS NULL) AS valid_count,
       count(*) FILTER (null_id) AS null_id_count,
       count(*) FILTER (wrong_lead) AS wrong_lead_count,
       count(*) FILTER (unscored) AS unscored_count,
       unscored_count / nullif(valid_count, 0) AS unscored_share
FROM judged
GROUP BY poll_date
