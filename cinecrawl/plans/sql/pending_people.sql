SELECT 'actor' AS role, id AS person_id, 'https://films.example.com/name/' || id || '/' AS url
FROM stored_actors WHERE coalesce(movie_num, 0) = 0
UNION ALL
SELECT 'director', id, 'https://films.example.com/name/' || id || '/'
FROM stored_directors WHERE movie_num IS NULL
