"""Team, game, player, shot and lineup statistics."""
