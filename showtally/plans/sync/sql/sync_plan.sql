-- uses: compared_keys
SELECT site_id, feed, slug,
    CASE WHEN row_hash = saved_hash THEN 'unchanged'
        WHEN row_hash IS NOT NULL THEN if(item_id IS NULL, 'insert', 'update')
        WHEN item_id IS NULL THEN 'forget'
        WHEN bool_or(row_hash IS DISTINCT FROM saved_hash) OVER (PARTITION BY site_id, feed)
            THEN 'delete'
        ELSE 'stray' END AS action,
    item_id
FROM compared_keys
