-- uses: timeline
SELECT game_id, seq, TRY_CAST(regexp_extract(score_home, '^[+-]?[0-9]+$') AS BIGINT) AS score_home,
       TRY_CAST(regexp_extract(score_away, '^[+-]?[0-9]+$') AS BIGINT) AS score_away, home, away
FROM timeline
