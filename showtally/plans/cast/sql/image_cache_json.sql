SELECT person_name, image_url FROM image_cache
