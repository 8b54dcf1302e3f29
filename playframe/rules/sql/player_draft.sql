SELECT draft_year, draft_number, {'year': draft_year, 'position': draft_number} AS draft, count(*) AS row_count
FROM player_records
GROUP BY ALL
