-- uses: onair_cast
SELECT onair_cast.person_name,
    if(image_cache.person_name IS NULL, 'absent', 'unresolved') AS reason,
    'https://people.example/search/person?query='
        || replace(url_encode(onair_cast.person_name), '%20', '+')
        || '&language=ko-KR&page=1' AS request_url
FROM onair_cast
LEFT JOIN image_cache ON onair_cast.person_name = image_cache.person_name
WHERE coalesce(image_url, '') = ''
