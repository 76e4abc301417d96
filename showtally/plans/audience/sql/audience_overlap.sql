-- uses: title_pairs
SELECT title, other_title,
    row_number() OVER (PARTITION BY title ORDER BY shared_uv DESC, other_title)::INT AS position,
    shared_uv, jaccard
FROM title_pairs
QUALIFY position <= 10
