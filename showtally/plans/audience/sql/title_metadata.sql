-- uses: works
SELECT DISTINCT title, genre, coalesce(sub_genres, '') AS sub_genres,
    coalesce(list_aggregate(casting, 'string_agg', ', '), '') AS cast_info
FROM works
