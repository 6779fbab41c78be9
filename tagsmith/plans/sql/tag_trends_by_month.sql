-- Questions per tag and UTC calendar month of creation (current rows).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) AS rn
  FROM questions
), pieces AS (
  SELECT DISTINCT id, creation_date, unnest(string_split(tags, '|')) AS tag
  FROM ranked WHERE rn = 1 AND tags IS NOT NULL
)
SELECT tag, CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month,
       count(*) AS questions
FROM pieces WHERE tag <> '' GROUP BY ALL
