WITH clock AS (SELECT TIMESTAMPTZ '2025-11-24 03:00:00+00' AS checked_at),
sources (source_name, cadence_seconds, newest_at) AS (
    SELECT 'fares_historical', 31 * 86400, max(loaded_at)
    FROM fares_historical WHERE loaded_at <= (FROM clock)
    UNION ALL
    SELECT 'price_snapshots', 6 * 3600, max(polled_at)
    FROM price_snapshots WHERE polled_at <= (FROM clock)
),
ages AS (
    SELECT *, (epoch_us((FROM clock)) - epoch_us(newest_at)) // 1000000 AS age_seconds FROM sources
)
SELECT source_name, newest_at, age_seconds,
       CASE WHEN age_seconds <= cadence_seconds THEN 'pass'
            WHEN age_seconds <= 2 * cadence_seconds THEN 'warn'
            ELSE 'error' END AS status
FROM ages
