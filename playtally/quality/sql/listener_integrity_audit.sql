-- Users whose plays and account do not agree.
WITH plays AS (
    SELECT * FROM streams WHERE COLUMNS(*) IS NOT NULL
),
checked AS (
    SELECT
        coalesce(plays.user_id, users.user_id) AS user_id,
        count(users.user_id) > 0 AS has_account,
        count(seq) AS plays,
        count(*) FILTER (listen_time < created_at) AS early_plays,
        min(listen_time) AS first_play,
        min(created_at) AS created_at
    FROM plays FULL JOIN users ON plays.user_id = users.user_id
    GROUP BY 1
)
SELECT
    user_id,
    CASE
        WHEN NOT has_account THEN 'unknown_user'
        WHEN plays = 0 THEN 'never_played'
        WHEN early_plays > 0 THEN 'played_before_signup'
    END AS finding,
    plays, early_plays, first_play, created_at
FROM checked
WHERE finding IS NOT NULL
