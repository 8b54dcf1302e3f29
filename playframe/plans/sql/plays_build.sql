-- uses: stored_actions as play_actions, stored_participants as play_participants, plays_clean
SELECT * FROM plays_clean
