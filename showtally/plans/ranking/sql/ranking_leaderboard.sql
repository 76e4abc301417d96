SELECT site_id,
    row_number() OVER (PARTITION BY site_id ORDER BY rank_no NULLS LAST, slug)::INT AS position,
    slug, rank_no, title, genre
FROM ranking_target
WHERE gender = '남녀 전체' AND age = '전체 연령'
