-- Per author (current rows with an owner): question count and the three
-- tags held by most of their questions (ties by tag), most used first.
WITH ranked_rows AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) AS rn
  FROM questions
), cur AS (
  SELECT * FROM ranked_rows WHERE rn = 1 AND owner_user_id IS NOT NULL
), pieces AS (
  SELECT DISTINCT id, owner_user_id, unnest(string_split(tags, '|')) AS tag
  FROM cur WHERE tags IS NOT NULL
), per_tag AS (
  SELECT owner_user_id, tag, count(*) AS n FROM pieces WHERE tag <> '' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY owner_user_id ORDER BY n DESC, tag) AS rk FROM per_tag
), owners AS (
  SELECT owner_user_id, count(*) AS questions FROM cur GROUP BY owner_user_id
)
SELECT o.owner_user_id, o.questions,
       coalesce(list(r.tag ORDER BY r.rk) FILTER (WHERE r.tag IS NOT NULL), []) AS top_tags
FROM owners o LEFT JOIN ranked r ON r.owner_user_id = o.owner_user_id AND r.rk <= 3
GROUP BY o.owner_user_id, o.questions
