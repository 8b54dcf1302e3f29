-- The season keys of 1983 to 2025.
SELECT printf('Season=%d-%02d', year, (year + 1) % 100) AS request_key, 'regular_season' AS kind
FROM range(1983, 2026) AS years(year)
UNION ALL
SELECT 'Season=' || year, 'postseason' FROM range(1983, 2026) AS years(year)
