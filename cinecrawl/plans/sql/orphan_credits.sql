WITH credits AS (
  SELECT id AS movie_id, 'director' AS role, 1 AS slot, director_id AS person_id FROM stored_movies
  UNION ALL SELECT id, 'actor', 1, actor_1_id FROM stored_movies
  UNION ALL SELECT id, 'actor', 2, actor_2_id FROM stored_movies
  UNION ALL SELECT id, 'actor', 3, actor_3_id FROM stored_movies
)
SELECT movie_id, role, CAST(slot AS INTEGER) AS slot, person_id
FROM credits c
WHERE person_id IS NOT NULL
  AND NOT (role = 'director' AND person_id IN (SELECT id FROM stored_directors))
  AND NOT (role = 'actor' AND person_id IN (SELECT id FROM stored_actors))
