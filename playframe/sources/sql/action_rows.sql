-- The actions of every valid fetch, superseded ones included.
-- uses: fetches
SELECT request_key, fetched_at, seq, game_id,
       TRY_CAST(regexp_extract(entry ->> 'actionNumber', '^[+-]?[0-9]+$') AS BIGINT) AS action_number,
       entry ->> 'clock' AS clock,
       TRY_CAST(regexp_extract(entry ->> 'period', '^[+-]?[0-9]+$') AS BIGINT) AS period,
       TRY_CAST(regexp_extract(entry ->> 'teamId', '^[+-]?[0-9]+$') AS BIGINT) AS team_id,
       TRY_CAST(regexp_extract(entry ->> 'personId', '^[+-]?[0-9]+$') AS BIGINT) AS person_id,
       entry ->> 'actionType' AS action_type, entry ->> 'subType' AS sub_type,
       entry ->> 'description' AS description,
       entry ->> 'scoreHome' AS score_home, entry ->> 'scoreAway' AS score_away,
       TRY_CAST(regexp_extract(entry ->> 'xLegacy', '^[+-]?[0-9]+$') AS BIGINT) AS x_legacy,
       TRY_CAST(regexp_extract(entry ->> 'yLegacy', '^[+-]?[0-9]+$') AS BIGINT) AS y_legacy,
       TRY_CAST(regexp_extract(entry ->> 'shotValue', '^[+-]?[0-9]+$') AS BIGINT) AS shot_value
FROM (
    SELECT * EXCLUDE (entries), (generate_subscripts(entries, 1) - 1)::INT AS seq, unnest(entries) AS entry
    FROM (
        SELECT request_key, fetched_at, document ->> '$.game.gameId' AS game_id,
               json_extract(document, '$.game.actions[*]') AS entries
        FROM fetches WHERE endpoint = 'playbyplayv3'
    )
)
