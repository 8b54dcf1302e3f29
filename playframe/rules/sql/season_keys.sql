-- uses: game_calendar
SELECT DISTINCT season, unnest(['regular_season', 'postseason']) AS kind,
       unnest([printf('Season=%d-%02d', season, (season + 1) % 100), 'Season=' || season]) AS request_key
FROM game_calendar
WHERE season IS NOT NULL
