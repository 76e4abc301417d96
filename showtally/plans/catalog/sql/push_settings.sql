SELECT push_id,
    coalesce([line FOR line IN settings IF line.setting_key = 'updated_at'][-1].setting_value, '')
        AS updated_at,
    coalesce(list_unique([line.setting_key FOR line IN settings]), 0)::INT AS setting_count
FROM feed_pushes
