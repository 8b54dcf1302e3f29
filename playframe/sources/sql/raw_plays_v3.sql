-- uses: action_rows, answers
SELECT * EXCLUDE (fetched_at)
FROM action_rows SEMI JOIN (FROM answers WHERE endpoint = 'playbyplayv3') USING (request_key, fetched_at)
