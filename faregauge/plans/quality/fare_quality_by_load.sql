SELECT loaded_at,
       count(*) AS row_count,
       count(*) FILTER (reject = 'fare') AS bad_fare_count,
       count(*) FILTER (reject = 'passengers') AS bad_passengers_count,
       count(*) FILTER (reject = 'missing') AS missing_airport_count,
       count(*) FILTER (reject = 'same') AS same_airport_count,
       count(*) FILTER (reject IS NULL) AS valid_count,
       count(*) FILTER (reject IS NULL AND NOT (
           regexp_full_match(origin, '[A-Z]{3}') AND regexp_full_match(dest, '[A-Z]{3}')))
           AS odd_code_count,
       count(*) FILTER (reject IS NULL
           AND (year IS NULL OR quarter IS NULL OR quarter NOT IN (1, 2, 3, 4)))
           AS bad_period_count,
       count(*) FILTER (reject IS NULL AND carrier IS NULL) AS null_carrier_count,
       count(*) FILTER (reject IS NULL AND airline_id IS NULL) AS null_airline_count,
       count(*) FILTER (reject IS NULL AND (distance_miles > 0) IS NOT TRUE) AS bad_distance_count
FROM (
    SELECT *,
           CASE WHEN (isfinite(mkt_fare_usd) AND mkt_fare_usd > 0 AND mkt_fare_usd < 1e16)
                    IS NOT TRUE THEN 'fare'
                WHEN (passengers > 0) IS NOT TRUE THEN 'passengers'
                WHEN origin IS NULL OR dest IS NULL THEN 'missing'
                WHEN origin = dest THEN 'same' END AS reject
    FROM fares_historical
)
GROUP BY loaded_at
