-- One row per '|'-separated tag piece of every history row, with its position.
SELECT id, title, unnest(string_split(tags, '|')) AS tag,
       CAST(unnest(range(1, len(string_split(tags, '|')) + 1)) AS INTEGER) AS pos
FROM questions WHERE tags IS NOT NULL
