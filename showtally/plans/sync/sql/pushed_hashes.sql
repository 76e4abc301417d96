-- The slugs and hashes of each site's newest push, for the feeds that accept it.
-- uses: newest_pushes, push_verdicts, catalog_row_hashes, ranking_records
SELECT site_id, feed, slug, row_hash, schema_version
FROM newest_pushes
JOIN push_verdicts USING (push_id)
JOIN (
    SELECT push_id, 'lineup' AS feed, slug, row_hash FROM catalog_row_hashes
    UNION ALL
    SELECT push_id, 'ranking', slug, row_hash FROM ranking_records
) USING (push_id, feed)
WHERE verdict = 'accepted'
