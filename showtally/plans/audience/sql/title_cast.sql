-- uses: title_metadata, padding
SELECT DISTINCT title, trim(piece, (FROM padding)) AS person_name
FROM (SELECT title, unnest(regexp_split_to_array(cast_info, '[,|]')) AS piece FROM title_metadata)
WHERE trim(piece, (FROM padding)) <> ''
