-- Questions per unordered pair of tags on the current row of each id.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) AS rn
  FROM questions
), pieces AS (
  SELECT DISTINCT id, unnest(string_split(tags, '|')) AS tag
  FROM ranked WHERE rn = 1 AND tags IS NOT NULL
), tagged AS (
  SELECT * FROM pieces WHERE tag <> ''
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag
