WITH fare_texts AS (
    SELECT loaded_at,
           (year, quarter, origin, dest, airline_id, carrier, mkt_fare_usd + 0, passengers,
            distance_miles)::VARCHAR AS text
    FROM fares_historical
),
loads AS (
    SELECT loaded_at, count(*) AS row_count, sha256(string_agg(text ORDER BY text)) AS content
    FROM fare_texts
    GROUP BY loaded_at
)
SELECT loaded_at, row_count,
       nullif(min(loaded_at) OVER (PARTITION BY content), loaded_at) AS repeat_of,
       repeat_of IS NOT NULL AS is_repeat
FROM loads
