-- uses: catalog_keys, catalog_records, padding
WITH checked AS (
    SELECT push_id, line_no,
        record.slug IS NULL AS blank_title,
        count(record.slug) OVER (PARTITION BY push_id, record.slug) > 1 AS duplicate_slug,
        record.status NOT IN ('onair', 'soon') AS unknown_status,
        NOT has_code AS no_code,
        NOT blank_title AND trim(poster_url, characters) <> '' AND poster IS NULL AS poster_dropped,
        trim(raw.premiere, characters) <> '' AND premiere_month = '' AS premiere_dropped,
        NOT blank_title AND trim(raw.episodes, characters) <> '' AND record.episodes IS NULL
            AS episodes_dropped
    FROM (SELECT *, (FROM padding) AS characters FROM lineup_rows) AS raw
    LEFT JOIN catalog_keys USING (push_id, line_no)
    LEFT JOIN catalog_records AS record USING (push_id, line_no)
)
SELECT push_id, line_no, issue, issue IN ('duplicate_slug', 'unknown_status') AS blocking
FROM checked UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (push_id, line_no))))
WHERE applies
