-- The rows of all valid season lists, of any season, superseded ones included.
-- uses: result_set_rows
SELECT request_key, seq, texts['season_id'] AS season_id, texts['game_id'] AS game_id,
       integers['team_id'] AS team_id, texts['game_date'] AS game_date, texts['matchup'] AS matchup,
       texts['wl'] AS wl, integers['pts'] AS pts, texts['team_name'] AS team_name,
       TRY_CAST(regexp_extract(texts['fg_pct'], '^[0-9.eE+-]+$') AS DOUBLE) AS fg_pct, integers['reb'] AS reb,
       fetched_at, is_answer
FROM result_set_rows
WHERE endpoint = 'leaguegamefinder'
