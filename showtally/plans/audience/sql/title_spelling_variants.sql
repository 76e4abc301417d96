-- uses: title_views, title_unique_viewers, padding
WITH spellings AS (
    SELECT *, lower(trim(title, (FROM padding))) AS folded FROM title_unique_viewers
), families AS (
    SELECT folded, arg_min(title, position) AS main_title, count(DISTINCT user_no) AS merged_uv
    FROM spellings
    JOIN title_views USING (title)
    GROUP BY folded
    HAVING count(DISTINCT title) > 1
)
SELECT title, total_uv, main_title, merged_uv FROM spellings JOIN families USING (folded)
