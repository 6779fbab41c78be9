-- Tags that differ only in letter case or surrounding white space.
WITH pieces AS (
  SELECT unnest(string_split(tags, '|')) AS piece FROM questions WHERE tags IS NOT NULL
), normed AS (
  SELECT lower(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS norm, piece
  FROM pieces WHERE piece <> ''
)
SELECT norm, list(DISTINCT piece ORDER BY piece) AS variants, count(*) AS occurrences
FROM normed GROUP BY norm HAVING count(DISTINCT piece) >= 2
