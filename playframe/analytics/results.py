"""Teams' results. Every function takes settled games, and teams are their abbreviations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    least,
    lit,
    max_by,
    rank,
    struct,
)

from playframe.operators.columns import alias_columns
from playframe.operators.ordered import Ordering, previous_non_null, running_count


def team_games(games: DataFrame, *required: str) -> DataFrame:
    """Each game once per side, as `team`, `opponent`, `at_home` and `won`.

    Games without two different sides, or with a null in a `required` column, are skipped.
    """
    sides = array(
        struct(*alias_columns(team="home", opponent="away", at_home=lit(True))),
        struct(*alias_columns(team="away", opponent="home", at_home=lit(False))),
    )
    usable = games.filter(col("home") != col("away")).dropna(
        subset=["game_id", *required]
    )
    per_side = usable.select("game_id", "date", "season", "winner", inline(sides))
    return per_side.withColumn("won", col("team") == col("winner"))


def standings(games: DataFrame) -> DataFrame:
    """Each team's record in every season; teams with the same share of wins share a rank."""
    won, at_home = col("won"), col("at_home")
    records = (
        team_games(games, "season")
        .groupBy("season", "team")
        .agg(
            count_if(won).alias("wins"),
            count_if(~won).alias("losses"),
            count_if(at_home & won).alias("home_wins"),
            count_if(at_home & ~won).alias("home_losses"),
            (count_if(won) / count("*")).alias("win_pct"),
        )
    )
    by_record = Window.partitionBy("season").orderBy(desc("win_pct"))
    return records.withColumn("season_rank", rank().over(by_record))


def head_to_head(games: DataFrame) -> DataFrame:
    """The all-time record and the latest meeting of every pair of teams that met."""
    return (
        team_games(games, "date")
        .filter(col("team") < col("opponent"))
        .groupBy(*alias_columns(team_a="team", team_b="opponent"))
        .agg(
            count("*").alias("games"),
            count_if("won").alias("a_wins"),
            count_if(~col("won")).alias("b_wins"),
            F.max("date").alias("last_date"),
            max_by("winner", struct("date", "game_id")).alias("last_winner"),
        )
    )


def _build_season_ordering(schedule: DataFrame) -> Ordering:
    return Ordering(["team", "season"], ["date", "game_id"], block=col("date")).fitted(
        schedule
    )


def find_streaks(games: DataFrame) -> DataFrame:
    """Every team's season cut into maximal runs of wins or of losses."""
    schedule = team_games(games, "date", "season")
    return (
        _build_season_ordering(schedule)
        .number_runs(schedule, ["won"], "streak_no")
        .groupBy("team", "season", "streak_no", "won")
        .agg(
            *alias_columns(
                games=count("*"), first_date=F.min("date"), last_date=F.max("date")
            )
        )
    )


def compute_recent_form(games: DataFrame, span: int = 10) -> DataFrame:
    """Before each game of a season, a team's days of rest and its wins in the last `span` games."""
    schedule = team_games(games, "date", "season")
    order = _build_season_ordering(schedule)
    numbered = order.scan(
        schedule, number=running_count(), previous_date=previous_non_null("date")
    )
    return order.trailing_sum(
        numbered, col("won").cast("int"), span, "number", "prior_wins"
    ).select(
        "team",
        "season",
        col("number").cast("int").alias("game_no"),
        "game_id",
        "date",
        "won",
        datediff("date", "previous_date").alias("days_since_last"),
        least(col("number") - 1, lit(span)).alias("prior_games"),
        "prior_wins",
    )
