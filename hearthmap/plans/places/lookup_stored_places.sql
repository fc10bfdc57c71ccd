WITH entries AS (
    SELECT unnest(['market', 'category', 'zip']) AS lookup_by, unnest([market, category, zip]) AS value, *
    FROM backfilled_places
), busiest AS (
    SELECT lookup_by, value
    FROM entries
    WHERE value IS NOT NULL
    GROUP BY lookup_by, value
    QUALIFY row_number() OVER (PARTITION BY lookup_by ORDER BY count(*) DESC, value) = 1
)
SELECT lookup_by, id, name, market, category, zip FROM entries JOIN busiest USING (lookup_by, value)
