-- uses: players_on_court
SELECT team_id, lineup, count(DISTINCT game_id) AS games, count(*) AS plays,
       sum(scored)::BIGINT AS points_for, sum(allowed)::BIGINT AS points_against
FROM (
    SELECT game_id, seq, team_id, scored, allowed, string_agg(player_id::VARCHAR, '-' ORDER BY player_id) AS lineup
    FROM players_on_court GROUP BY ALL HAVING count(*) = 5
)
GROUP BY team_id, lineup
