-- uses: sync_plan, newest_pushes, ranking_records
SELECT site_id, slug, record.title, item.title AS previous_title, item.genre
FROM sync_plan
JOIN newest_pushes USING (site_id)
JOIN ranking_records AS record USING (push_id, slug)
JOIN ranking_target AS item USING (site_id, slug)
WHERE feed = 'ranking' AND action = 'update'
    AND record.genre = '' AND item.genre <> ''
    AND record.title IS DISTINCT FROM item.title
