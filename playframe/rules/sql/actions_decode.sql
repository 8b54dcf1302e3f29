-- uses: action_rows
SELECT * FROM action_rows
