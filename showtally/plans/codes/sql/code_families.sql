-- uses: works
WITH RECURSIVE links AS (
    SELECT media_code_from AS code, media_code_to AS other FROM code_redirect
    UNION SELECT media_code_to, media_code_from FROM code_redirect
    UNION SELECT one.media_code, two.media_code FROM works AS one JOIN works AS two USING (title)
    UNION SELECT media_code, NULL FROM content_meta WHERE media_type IN ('PROGRAM', 'MOVIE')
), reached AS (
    SELECT code AS media_code, code AS relative FROM links WHERE code IS NOT NULL
    UNION
    SELECT media_code, other FROM reached JOIN links ON code = relative WHERE other IS NOT NULL
)
SELECT media_code, min(relative) AS family, count(*) AS family_size
FROM reached
GROUP BY media_code
