"""The three cleaned tables (games, plays, players) and the jobs that build and update them."""
