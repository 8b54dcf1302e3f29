"""Jobs that derive statistics from the archived feeds."""

from pyspark.sql import DataFrame, SparkSession

from playframe.analytics import (
    activity,
    box_scores,
    careers,
    incidents,
    lineups,
    networks,
    results,
    scoring,
    shots,
    stints,
    team_scores,
)
from playframe.analytics.lineup_repair import repair_lineups
from playframe.analytics.possessions import (
    split_into_possessions,
    compute_team_efficiency,
)
from playframe.analytics.roles import explode_event_roles
from playframe.analytics.sequences import find_frequent_sequences
from playframe.plans.archive import Archive
from playframe.storage.parquet import rebalance_for_write, write_table


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record and rank per season."""
    return results.standings(Archive(spark, data_dir).games)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time record and latest matchup for each pair of teams."""
    return results.head_to_head(Archive(spark, data_dir).games)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each team's season into winning and losing streaks."""
    return results.find_streaks(Archive(spark, data_dir).games)


def team_form(spark: SparkSession, data_dir: str, *, span: int = 10) -> DataFrame:
    """Compute each team's rest days and recent record as of the start of each game."""
    return results.compute_recent_form(Archive(spark, data_dir).games, span)


def line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' points per game and period."""
    return scoring.compute_line_scores(Archive(spark, data_dir).timeline)


def game_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each game's lead changes, ties, largest leads and comeback."""
    return scoring.game_flow(Archive(spark, data_dir).timeline)


def scoring_runs(
    spark: SparkSession, data_dir: str, *, min_points: int = 8
) -> DataFrame:
    """Find runs of unanswered points."""
    return scoring.find_scoring_runs(Archive(spark, data_dir).timeline, min_points)


def possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each game into possessions, with the points and final play type of each."""
    return split_into_possessions(Archive(spark, data_dir).timeline)


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace, turnover rate and ratings per 100 possessions for each team and season."""
    archive = Archive(spark, data_dir)
    return compute_team_efficiency(
        split_into_possessions(archive.timeline), archive.seasons
    )


def team_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team box scores per game, with separate offensive and defensive rebounds."""
    return team_scores.compute_team_box_scores(Archive(spark, data_dir).timeline)


def team_four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's shooting, turnover, rebounding and free throw rates per season."""
    return team_scores.compute_four_factors(
        team_box_scores(spark, data_dir), Archive(spark, data_dir).seasons
    )


def rebound_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rebound as offensive or defensive."""
    archive = Archive(spark, data_dir)
    return incidents.classify_rebounds(archive.timeline, archive.participants)


def free_throw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group free throws into trips to the line."""
    archive = Archive(spark, data_dir)
    return incidents.group_free_throw_trips(archive.timeline, archive.participants)


def foul_trouble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running foul counts for each player per game and each team per period."""
    archive = Archive(spark, data_dir)
    return incidents.foul_trouble(archive.table("play_actions"), archive.participants)


def player_event_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players involved in each play and their roles."""
    roles = explode_event_roles(Archive(spark, data_dir).events)
    return roles.select("game_id", "seq", "role", "player_id", "period", "points")


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player box scores per game."""
    return box_scores.compute_box_scores(Archive(spark, data_dir).events)


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season and career totals, including shooting efficiency."""
    archive = Archive(spark, data_dir)
    boxes = box_scores.compute_box_scores(archive.events)
    return box_scores.compute_season_totals(
        boxes, archive.seasons, archive.table("player_list")
    )


def season_leaders(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank each season's top players in points, rebounds, assists, steals and blocks."""
    archive = Archive(spark, data_dir)
    return box_scores.rank_season_leaders(
        box_scores.compute_box_scores(archive.events), archive.seasons, places
    )


def clutch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's scoring in the last five minutes of close games."""
    archive = Archive(spark, data_dir)
    return box_scores.clutch_scoring(archive.timeline, archive.participants)


def age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-game production by position and age."""
    archive = Archive(spark, data_dir)
    return careers.compute_age_curve(
        box_scores.compute_box_scores(archive.events), archive.dates, archive.profiles
    )


def draft_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize player count, height, weight and career length per draft class."""
    return careers.summarize_draft_classes(Archive(spark, data_dir).profiles)


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each player's team tenures in chronological order."""
    archive = Archive(spark, data_dir)
    return careers.compute_team_tenures(archive.participants, archive.dates)


def shot_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a denormalized table of all shots, partitioned by season."""
    archive = Archive(spark, data_dir)
    teams = archive.table("team_list")
    shot_log_df = shots.shot_log(
        archive.timeline, archive.participants, archive.calendar, teams, archive.records
    )
    return write_table(
        rebalance_for_write(shot_log_df, "season"), output, partition_by=["season"]
    )


def shot_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each team's shots on a court grid and compare each cell with the league average."""
    return shots.build_shot_chart(Archive(spark, data_dir).timeline)


def shot_zone_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shot distribution and efficiency by season and court zone."""
    archive = Archive(spark, data_dir)
    return shots.compute_zone_trends(archive.timeline, archive.seasons)


def shooting_over_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's field goal points with the league-average expected points for the same shots."""
    archive = Archive(spark, data_dir)
    return shots.shooting_over_expectation(
        archive.timeline, archive.participants, archive.seasons
    )


def approx_shot_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shot distance quantiles for each team's made and missed shots."""
    return shots.estimate_distance_quantiles(Archive(spark, data_dir).timeline)


def approx_active_players(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write mergeable HLL sketches per team and season, and estimate distinct players and games from them."""
    archive = Archive(spark, data_dir)
    sketches = activity.build_activity_sketches(
        archive.table("play_actions"), archive.seasons
    )
    return activity.active_players(write_table(sketches, output))


def frequent_play_sequences(
    spark: SparkSession, data_dir: str, *, length: int = 4, min_share: float = 0.002
) -> DataFrame:
    """Find the most common sequences of consecutive play types."""
    return find_frequent_sequences(Archive(spark, data_dir).timeline, length, min_share)


def assist_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted passer-to-scorer assist graph."""
    archive = Archive(spark, data_dir)
    return networks.with_passer_shares(
        networks.aggregate_assist_pairs(archive.timeline, archive.participants)
    )


def assist_pagerank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Score playmakers by PageRank on the assist graph."""
    archive = Archive(spark, data_dir)
    return networks.compute_playmaker_scores(
        networks.aggregate_assist_pairs(archive.timeline, archive.participants),
        iterations,
    )


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's distance in the teammate graph from the player with the most games."""
    return networks.teammate_distance(Archive(spark, data_dir).participants)


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each player's on-court stints."""
    archive = Archive(spark, data_dir)
    return stints.build_player_stints(archive.timeline, archive.participants)


def player_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's minutes and plus-minus per game."""
    archive = Archive(spark, data_dir)
    return stints.compute_plus_minus(archive.timeline, archive.participants)


def player_on_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's point differential per season with each player on and off the court."""
    archive = Archive(spark, data_dir)
    return stints.compute_on_off_splits(
        archive.timeline, archive.participants, archive.seasons
    )


def lineup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points scored and allowed for each five-player lineup."""
    archive = Archive(spark, data_dir)
    return lineups.compute_lineup_ratings(archive.timeline, archive.participants)


def lineup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer both teams' five-player lineups for every play, handling missing or conflicting substitutions."""
    archive = Archive(spark, data_dir)
    return repair_lineups(archive.timeline, archive.participants)
