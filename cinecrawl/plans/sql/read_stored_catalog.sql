SELECT id AS movie_id, url, nullif(name, 'Error') AS name,
       CASE WHEN score <> -1 THEN CAST(score AS DECIMAL(3,1)) END AS score,
       CASE WHEN regexp_full_match(release_date, '[0-9]{4}') THEN CAST(release_date AS INTEGER) END AS release_year,
       nullif(gross, '-1') AS gross,
       CASE WHEN runtime <> -1 THEN runtime END AS runtime,
       nullif(aspect_ratio, '-1') AS aspect_ratio,
       director_id, actor_1_id, actor_2_id, actor_3_id
FROM stored_movies
