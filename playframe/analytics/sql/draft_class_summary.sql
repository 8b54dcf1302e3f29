-- uses: players_clean
SELECT if(regexp_full_match(draft_year, '[0-9]{4}|Undrafted'), draft_year, 'unknown') AS draft_class,
       count(*) AS players, count(*) FILTER (is_nba) AS league_players,
       avg(height) AS mean_height, avg(weight) AS mean_weight,
       median(years_active[2] - years_active[1] + 1) FILTER (years_active[2] >= years_active[1]) AS median_career
FROM players_clean
GROUP BY ALL
