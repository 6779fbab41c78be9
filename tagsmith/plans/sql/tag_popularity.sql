-- Per tag: questions carrying it (current row of each id), first and last
-- creation time, and share of the questions with any tag.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) AS rn
  FROM questions
), pieces AS (
  SELECT DISTINCT id, creation_date, unnest(string_split(tags, '|')) AS tag
  FROM ranked WHERE rn = 1 AND tags IS NOT NULL
), tagged AS (
  SELECT * FROM pieces WHERE tag <> ''
)
SELECT tag, count(*) AS questions, min(creation_date) AS first_used,
       max(creation_date) AS last_used,
       count(*) / (SELECT count(DISTINCT id) FROM tagged) AS share
FROM tagged GROUP BY tag
