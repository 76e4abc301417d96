-- uses: ranking_segments, padding
WITH cells AS (
    SELECT push_id, line_no, title,
        coalesce(nullif(gender, ''), 'MF') AS gender,
        coalesce(age, '') AS age,
        coalesce(try_cast(regexp_extract(trim(rank_text, (FROM padding)), '^[+-]?\d+') AS INT), 0)
            AS rank_no,
        concat_ws(' · ', nullif(main_genre, ''), nullif(sub_genre, '')) AS genre
    FROM ranking_rows
    WHERE trim(title, (FROM padding)) <> '' AND rank_text <> ''
), records AS (
    SELECT push_id, line_no,
        printf('%s-%s-%02d', if(gender_label IS NULL, 'x', lower(gender)), if(age = '', 'all', age),
            rank_no) AS slug,
        title, coalesce(gender_label, gender) AS gender, coalesce(age_label, age) AS age,
        rank_no, genre
    FROM cells
    LEFT JOIN (SELECT DISTINCT gender, gender_label FROM ranking_segments) USING (gender)
    LEFT JOIN (SELECT DISTINCT age, age_label FROM ranking_segments) USING (age)
)
SELECT *,
    left(sha1(to_json(struct_pack(title, gender, age, rank_no, genre))::VARCHAR), 16) AS row_hash
FROM records
