-- The ranking collections after a sync. New items have a null id here.
-- uses: sync_plan, newest_pushes, ranking_records
WITH changes AS (
    FROM sync_plan WHERE feed = 'ranking' AND action IN ('insert', 'update', 'delete')
)
SELECT site_id, slug, item.item_id, record.title, record.gender, record.age, record.rank_no,
    coalesce(nullif(record.genre, ''), item.genre) AS genre
FROM changes
JOIN newest_pushes USING (site_id)
JOIN ranking_records AS record USING (push_id, slug)
LEFT JOIN ranking_target AS item USING (site_id, slug)
UNION ALL BY NAME
SELECT * EXCLUDE (old_content) FROM ranking_target ANTI JOIN changes USING (site_id, slug)
