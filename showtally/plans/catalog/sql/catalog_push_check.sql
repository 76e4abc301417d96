-- uses: catalog_records, padding
WITH headers AS (
    SELECT push_id, site_id,
        coalesce([lower(trim(cell, characters)) FOR cell IN lineup_header], []) AS names
    FROM (SELECT *, (FROM padding) AS characters FROM feed_pushes)
), counts AS (
    SELECT push_id, site_id,
        coalesce(array_to_string([
            name FOR name IN ['status', 'title', 'genre', 'poster_url']
            IF NOT list_contains(names, name)
        ], ','), '') AS missing_columns,
        count(slug) AS record_count,
        count(slug) - count(DISTINCT slug) AS surplus_slugs,
        count(*) FILTER (status NOT IN ('onair', 'soon')) AS bad_labels
    FROM headers
    LEFT JOIN catalog_records USING (push_id)
    GROUP BY push_id, site_id, names
)
SELECT *,
    CASE WHEN missing_columns <> '' THEN 'missing_columns'
        WHEN record_count = 0 THEN 'empty'
        WHEN surplus_slugs > 0 THEN 'duplicate_slug'
        WHEN bad_labels > 0 THEN 'unknown_label'
        ELSE 'accepted' END AS verdict
FROM counts
