-- The content rows that give a title.
SELECT *, coalesce(program_title, item_title) AS title
FROM content_meta
WHERE media_type IN ('PROGRAM', 'MOVIE') AND title IS NOT NULL
