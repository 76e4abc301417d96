-- uses: works, padding
SELECT DISTINCT title, trim(piece, (FROM padding)) AS tag
FROM (SELECT title, unnest(regexp_split_to_array(sub_genres, '[/#|]')) AS piece FROM works)
WHERE trim(piece, (FROM padding)) <> ''
