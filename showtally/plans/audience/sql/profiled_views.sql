-- Each view once per profile row of its user, with the age group on the day of viewing.
-- uses: title_views
SELECT title_views.*,
    user_profile.user_no IS NOT NULL AS has_profile,
    CASE WHEN has_profile THEN coalesce(user_profile.gender, '알 수 없음') END AS gender,
    date_sub('year', birth, local_date) AS years,
    CASE WHEN years >= 0 THEN least(greatest(years // 10, 1), 6) * 10 END AS decade,
    coalesce(decade || if(decade = 60, '대 이상', '대'), '기타') AS age_group,
    CASE WHEN user_profile.gender IN ('F', 'M') THEN lower(user_profile.gender) || decade END
        AS cell
FROM title_views
LEFT JOIN user_profile ON title_views.user_no = user_profile.user_no
