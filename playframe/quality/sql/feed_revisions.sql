-- uses: fetches
WITH versions AS (
    SELECT request_key, fetched_at, json_extract(document, '$.game.actions[*]') AS entries,
           lag(fetched_at) OVER by_time AS previous_at,
           lag(json_array_length(document, '$.game.actions')) OVER by_time::BIGINT AS previous_length
    FROM fetches
    WHERE endpoint = 'playbyplayv3' AND json_type(document, '$.game.actions') = 'ARRAY'
    WINDOW by_time AS (PARTITION BY request_key ORDER BY fetched_at)
), tallies AS (
    SELECT request_key, fetched_at, previous_at, count(*) AS copies,
           to_json(json_extract_string(entry, [
               'actionNumber', 'clock', 'period', 'teamId', 'personId', 'actionType', 'subType', 'description',
               'scoreHome', 'scoreAway', 'xLegacy', 'yLegacy', 'shotValue'
           ]))::VARCHAR AS fields
    FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry FROM versions)
    GROUP BY ALL
), shared AS (
    SELECT newer.request_key, newer.fetched_at, sum(least(newer.copies, older.copies))::BIGINT AS actions
    FROM tallies AS newer JOIN tallies AS older
      ON older.request_key = newer.request_key AND older.fetched_at = newer.previous_at
     AND older.fields = newer.fields
    GROUP BY ALL
)
SELECT request_key, fetched_at, previous_at, coalesce(actions, 0) AS unchanged,
       len(entries) - unchanged AS added, previous_length - unchanged AS removed
FROM versions LEFT JOIN shared USING (request_key, fetched_at)
WHERE previous_at IS NOT NULL
