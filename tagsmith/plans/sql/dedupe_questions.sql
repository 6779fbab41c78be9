-- The row with the greatest last_activity_date of every question id.
SELECT id, title, body, tags, creation_date, last_activity_date, last_edit_date,
       owner_user_id, owner_display_name, score, view_count, answer_count, comment_count
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) AS rn
      FROM questions)
WHERE rn = 1
