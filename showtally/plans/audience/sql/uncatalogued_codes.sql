-- uses: coded_plays, works
SELECT code AS media_code,
    CASE WHEN code IN (
            SELECT media_code FROM content_meta WHERE media_type IN ('PROGRAM', 'MOVIE')
        ) THEN 'no_title'
        WHEN code IN (SELECT media_code FROM content_meta) THEN 'other_type'
        WHEN code IN (SELECT media_code_from FROM code_redirect WHERE media_code_to IS NOT NULL)
            THEN 'needs_second_hop'
        ELSE 'unknown' END AS reason,
    count(*) AS play_rows,
    count(DISTINCT user_no) AS uv
FROM coded_plays
ANTI JOIN works ON code = works.media_code
WHERE code IS NOT NULL AND local_date BETWEEN DATE '2026-02-15' AND DATE '2026-03-15'
GROUP BY code
