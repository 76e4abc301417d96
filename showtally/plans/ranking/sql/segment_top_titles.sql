-- uses: segment_title_viewers, title_metadata
SELECT gender, age,
    row_number() OVER (PARTITION BY gender, age ORDER BY uv DESC, title)::INT AS rank_no,
    title, main_genre, sub_genre, uv
FROM segment_title_viewers
JOIN (
    SELECT DISTINCT ON (title) title, coalesce(genre, '') AS main_genre, sub_genres AS sub_genre
    FROM title_metadata
    ORDER BY title, main_genre, sub_genre
) USING (title)
QUALIFY rank_no <= 50
