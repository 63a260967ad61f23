WITH people AS (
  SELECT 'actor' AS role, * FROM stored_actors
  UNION ALL SELECT 'director' AS role, * FROM stored_directors
), tokens AS (
  SELECT role, id, actor_total_score AS list_text,
         list_filter(list_transform(string_split(actor_total_score, ','), lambda x: trim(x)), lambda x: x <> '') AS toks
  FROM people
)
SELECT role, id AS person_id,
       CASE WHEN list_text IS NULL
              OR coalesce(list_bool_or(list_transform(toks, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))), false)
            THEN NULL
            ELSE CAST(coalesce(list_sum(list_transform(toks, lambda x: TRY_CAST(x AS DECIMAL(30,6)))), 0) AS DECIMAL(18,1))
       END AS total,
       CAST(coalesce(len(toks), 0) AS INTEGER) AS tokens,
       CAST(coalesce(len(list_filter(toks, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                         AND TRY_CAST(x AS DECIMAL(30,6)) = 0)), 0) AS INTEGER) AS zero_tokens
FROM tokens
