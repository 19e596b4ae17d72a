WITH trimmed AS (SELECT title_id, trim(COLUMNS(* EXCLUDE (title_id)), ' ') FROM game_titles),
tidied AS (
  SELECT title_id, nullif(regexp_replace(COLUMNS(* EXCLUDE (title_id)), '^(tbd|n/a)$', '', 'i'), '') FROM trimmed
),
parsed AS (
  SELECT *, list_transform(
    [release_year, critic_score, user_score],
    lambda text: if(regexp_full_match(text, '[0-9]+([.,][0-9]+)?'),
                    TRY_CAST(replace(text, ',', '.') AS DECIMAL(38, 30)), NULL)
  ) AS numbers
  FROM tidied
),
checked AS (
  SELECT *, [
    if(numbers[1] BETWEEN 1950 AND 2030 AND numbers[1] = floor(numbers[1]), numbers[1], NULL),
    if(numbers[2] <= 100, numbers[2], NULL),
    if(numbers[3] <= 10, numbers[3], NULL)
  ] AS valid
  FROM parsed
)
SELECT title_id, title AS name, lower(COLUMNS(['platform', 'genre', 'age_rating'])),
       valid[1]::INT AS release_year, valid[2]::DOUBLE AS critic_score, valid[3]::DOUBLE AS user_score,
       (list_count([c.release_year, c.critic_score, c.user_score]) - list_count(valid))::INT AS rejected
FROM checked c
