-- Distinct cleaned actions with their type, clock, scores and points.
WITH trimmed AS (
    SELECT DISTINCT game_id, seq, action_number, period, nullif(team_id, 0) AS team_id,
           x_legacy, y_legacy, shot_value,
           nullif(regexp_replace(
               COLUMNS('^(clock|action_type|sub_type|description|score_home|score_away)$'),
               '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS '\1'
    FROM play_actions
), filled AS (
    SELECT *,
           last_value(TRY_CAST(regexp_extract(score_home, '^[+-]?[0-9]+$') AS BIGINT) IGNORE NULLS) OVER game AS home,
           last_value(TRY_CAST(regexp_extract(score_away, '^[+-]?[0-9]+$') AS BIGINT) IGNORE NULLS) OVER game AS away,
           TRY_CAST(regexp_extract(clock, '^PT([0-9]+)M([0-9.]{2,})S$', 1) AS DOUBLE) AS clock_minutes,
           TRY_CAST(regexp_extract(clock, '^PT([0-9]+)M([0-9.]{2,})S$', 2) AS DOUBLE) AS clock_seconds
    FROM trimmed
    WINDOW game AS (PARTITION BY game_id ORDER BY seq)
)
SELECT *, lag(home) OVER game AS home_before, lag(away) OVER game AS away_before,
       home - home_before AS home_change, away - away_before AS away_change,
       coalesce(home_change, 0) + coalesce(away_change, 0) AS points,
       coalesce(clock_minutes + clock_seconds / 60, 0) AS mins_remaining,
       CASE WHEN action_type IN ('Made Shot', 'Missed Shot') THEN 'Shot'
            WHEN action_type = 'Violation' THEN 'Foul'
            WHEN action_type IS NOT NULL THEN action_type
            WHEN regexp_extract(description, 'STEAL|BLOCK') = 'STEAL' THEN 'Steal'
            WHEN description LIKE '%BLOCK%' THEN 'Block' END AS type
FROM filled
WINDOW game AS (PARTITION BY game_id ORDER BY seq)
