-- uses: baseline_states
WITH changes AS (
    SELECT * FROM baseline_states
    QUALIFY quartiles IS DISTINCT FROM lag(quartiles) OVER (
        PARTITION BY route_origin, route_dest, quarter_bucket ORDER BY valid_from)
)
SELECT route_origin, route_dest, quarter_bucket,
       row_number() OVER by_load AS version_number,
       valid_from,
       lead(valid_from) OVER by_load AS valid_to,
       valid_to IS NULL AS is_current,
       quartiles[1] AS p25_fare_usd, quartiles[2] AS median_fare_usd, quartiles[3] AS p75_fare_usd,
       sample_size
FROM changes
WINDOW by_load AS (PARTITION BY route_origin, route_dest, quarter_bucket ORDER BY valid_from)
