-- uses: segmented_scores
SELECT cabin_class, lead_from_days,
       count(*) AS scored_count,
       avg((price_usd < baseline_p25_usd)::INTEGER) AS share_below_p25,
       avg((price_usd < baseline_median_usd)::INTEGER) AS share_below_median,
       avg((price_usd < baseline_p75_usd)::INTEGER) AS share_below_p75,
       avg(is_deal::INTEGER) AS deal_rate,
       quantile_disc(deal_score, 0.5) AS median_deal_score
FROM segmented_scores
WHERE deal_score IS NOT NULL
GROUP BY ALL
