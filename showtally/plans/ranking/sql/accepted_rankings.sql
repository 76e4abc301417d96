-- The records of each site's accepted pushes; recency 1 is the newest of these.
-- uses: ranking_push_check, ranking_records
SELECT site_id, ranking_records.*,
    dense_rank() OVER (PARTITION BY site_id ORDER BY pushed_at DESC, push_id DESC) AS recency
FROM feed_pushes
JOIN ranking_push_check USING (push_id, site_id)
JOIN ranking_records USING (push_id)
WHERE verdict = 'accepted'
