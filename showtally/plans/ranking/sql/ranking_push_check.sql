-- uses: ranking_records, ranking_segments, padding
WITH headers AS (
    SELECT push_id, site_id,
        coalesce([lower(trim(cell, characters)) FOR cell IN ranking_header], []) AS names
    FROM (SELECT *, (FROM padding) AS characters FROM feed_pushes)
), segments AS (
    SELECT push_id, count(DISTINCT (coalesce(nullif(gender, ''), 'MF'), coalesce(age, ''))) AS named
    FROM ranking_rows
    GROUP BY push_id
), counts AS (
    SELECT push_id, site_id,
        coalesce(array_to_string([
            name FOR name IN ['gender', 'age', 'rank', 'title', 'main_genre']
            IF NOT list_contains(names, name)
        ], ','), '') AS missing_columns,
        count(slug) AS record_count,
        count(slug) - count(DISTINCT slug) AS surplus_slugs,
        count(slug) - count(age_label) AS bad_labels,
        coalesce(named, 0) AS segment_count
    FROM headers
    LEFT JOIN segments USING (push_id)
    LEFT JOIN ranking_records AS record USING (push_id)
    LEFT JOIN ranking_segments ON record.gender = gender_label AND record.age = age_label
    GROUP BY push_id, site_id, names, named
)
SELECT *,
    CASE WHEN missing_columns <> '' THEN 'missing_columns'
        WHEN record_count = 0 THEN 'empty'
        WHEN surplus_slugs > 0 THEN 'duplicate_slug'
        WHEN bad_labels > 0 THEN 'unknown_label'
        ELSE 'accepted' END AS verdict
FROM counts
