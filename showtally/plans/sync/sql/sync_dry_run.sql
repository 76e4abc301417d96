-- uses: sync_plan, compared_keys
SELECT site_id, feed, count(row_hash) AS record_count,
    count(*) FILTER (action = 'insert') AS inserts,
    count(*) FILTER (action = 'update') AS updates,
    count(*) FILTER (action = 'delete') AS deletes,
    count(*) FILTER (action = 'unchanged') AS unchanged,
    count(saved_hash) FILTER (row_hash IS NULL) AS left_source,
    inserts + updates + deletes > 0 AS would_publish
FROM sync_plan
JOIN compared_keys USING (site_id, feed, slug)
GROUP BY site_id, feed
