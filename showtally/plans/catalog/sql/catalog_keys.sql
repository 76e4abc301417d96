-- uses: padding
SELECT push_id, line_no,
    if(digits <> '', 'p' || digits,
        't-' || trim(regexp_replace(lower(title), '[^a-z0-9가-힣]+', '-', 'g'), '-')) AS slug,
    digits <> '' AS has_code,
    row_number() OVER (PARTITION BY push_id ORDER BY line_no)::INT AS sort_order
FROM (
    SELECT *, regexp_extract(coalesce(poster_url, ''), '(?i)/P(\d+)\.(jpg|png|webp)', 1) AS digits
    FROM lineup_rows
    WHERE trim(title, (FROM padding)) <> ''
)
