-- Applies the pushes one after the other.
-- uses: accepted_entries, accepted_lineups, catalog_records
WITH RECURSIVE held AS (
    SELECT site_id, slug, push_id, push_id AS since_push_id, episodes, poster
    FROM accepted_entries AS entry
    WHERE NOT EXISTS (
        FROM accepted_entries AS earlier
        WHERE earlier.push_id = entry.previous_push_id AND earlier.slug = entry.slug
    )
    UNION ALL
    SELECT held.site_id, held.slug, entry.push_id, since_push_id,
        coalesce(entry.episodes, held.episodes), coalesce(entry.poster, held.poster)
    FROM held
    JOIN accepted_entries AS entry
        ON entry.previous_push_id = held.push_id AND entry.slug = held.slug
)
SELECT site_id, slug, since_push_id,
    record.* EXCLUDE (push_id, line_no, slug)
        REPLACE (held.episodes AS episodes, held.poster AS poster)
FROM held
JOIN catalog_records AS record USING (push_id, slug)
WHERE push_id IN (SELECT push_id FROM accepted_lineups WHERE next_push_id IS NULL)
