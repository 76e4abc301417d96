-- The catalog collections after a forced sync. New items have a null id here.
-- uses: catalog_push_check, newest_pushes, catalog_records
WITH synced AS (
    FROM newest_pushes
    SEMI JOIN (FROM catalog_push_check WHERE verdict = 'accepted') USING (push_id)
)
SELECT site_id, slug, item_id,
    record.* EXCLUDE (push_id, line_no, slug) REPLACE (
        coalesce(record.episodes, item.episodes) AS episodes,
        coalesce(record.poster, item.poster) AS poster
    ),
    editor_note
FROM synced
JOIN catalog_records AS record USING (push_id)
LEFT JOIN catalog_target AS item USING (site_id, slug)
UNION ALL BY NAME
SELECT * EXCLUDE (previous_rank, is_new, ad_info)
FROM catalog_target ANTI JOIN synced USING (site_id)
