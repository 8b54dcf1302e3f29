-- The game log with its matchup, date and season parsed.
SELECT *, string_split(matchup, ' ')[1] AS team, string_split(matchup, ' ')[2] AS separator,
       string_split(matchup, ' ')[3] AS opponent,
       CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND game_date >= '0001'
            THEN TRY_CAST(game_date AS DATE) END AS date,
       TRY_CAST(regexp_extract(right(season_id, 4), '^[+-]?[0-9]+$') AS BIGINT) AS season
FROM game_log
