-- Every slug of the synced sites, with its pushed hash, its saved hash and its item.
-- uses: pushed_hashes
WITH saved AS (
    FROM sync_state SEMI JOIN pushed_hashes USING (site_id, feed, schema_version)
), items AS (
    FROM (
        SELECT site_id, 'lineup' AS feed, slug, item_id FROM catalog_target
        UNION ALL
        SELECT site_id, 'ranking', slug, item_id FROM ranking_target
    ) SEMI JOIN pushed_hashes USING (site_id, feed)
)
SELECT site_id, feed, slug, pushed_hashes.row_hash, saved.row_hash AS saved_hash, item_id
FROM pushed_hashes
FULL JOIN saved USING (site_id, feed, slug)
FULL JOIN items USING (site_id, feed, slug)
