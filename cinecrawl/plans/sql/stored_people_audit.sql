WITH people AS (
  SELECT 'actor' AS role, * FROM stored_actors
  UNION ALL SELECT 'director' AS role, * FROM stored_directors
), tokens AS (
  SELECT *, actor_total_score AS list_text,
         list_filter(list_transform(string_split(actor_total_score, ','), lambda x: trim(x)), lambda x: x <> '') AS toks
  FROM people
), checked AS (
  SELECT *,
         CASE WHEN coalesce(list_bool_or(list_transform(toks, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))), false)
              THEN NULL
              ELSE coalesce(list_sum(list_transform(toks, lambda x: TRY_CAST(x AS DECIMAL(30,6)))), 0) END AS total,
         len(list_filter(toks, lambda x: NOT coalesce(regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                                 AND TRY_CAST(x AS DECIMAL(30,6)) = 0, false))) AS nonzero
  FROM tokens
)
SELECT role, id AS person_id, reason FROM (
  SELECT role, id,
         CASE WHEN actor_name IS NULL OR actor_name = '' THEN 'name_missing'
              WHEN list_text IS NULL OR list_text = '' THEN 'list_missing'
              WHEN movie_num <> nonzero THEN 'count_mismatch'
              WHEN coalesce(abs(actor_score - CAST(total AS DOUBLE) / movie_num) > 1e-6, true) THEN 'mean_mismatch'
         END AS reason
  FROM checked
  WHERE coalesce(movie_num, 0) > 0
) audited
WHERE reason IS NOT NULL
