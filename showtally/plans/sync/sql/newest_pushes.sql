SELECT DISTINCT ON (site_id) site_id, push_id
FROM feed_pushes
ORDER BY site_id, pushed_at DESC, push_id DESC
