SELECT coalesce(stored_id, derived_id) AS snapshot_id,
       *,
       CASE WHEN derived_id IS NULL THEN 'underivable'
            WHEN stored_id IS NULL THEN 'filled'
            WHEN stored_id = derived_id THEN 'match'
            ELSE 'differs' END AS id_state
FROM (
    SELECT polled_at,
           snapshot_id AS stored_id,
           origin || '-' || dest || '-' || carrier || '-' || departure_date || '-'
               || replace(strftime(timezone('UTC', polled_at), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
                          '.000000', '')
               || coalesce('-' || nullif(cabin_class, 'economy'), '') AS derived_id
    FROM price_snapshots
)
