"""Score progression within each game. Every function takes a timeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    try_subtract,
    when,
)

from playframe.functions.numbers import or_zero
from playframe.operators.columns import alias_columns
from playframe.operators.ordered import previous_non_null, running_sum
from playframe.operators.per_game import build_game_ordering
from playframe.plans.timeline import SIDES


def compute_line_scores(timeline: DataFrame) -> DataFrame:
    """Compute home and away points per period, with running totals. Score corrections are subtracted."""
    periods = (
        timeline.filter(col("period").isNotNull())
        .groupBy("game_id", "period")
        .agg(
            *(
                or_zero(F.sum(f"{side}_change")).alias(f"{side}_points")
                for side in SIDES
            )
        )
    )
    running_totals = {f"{side}_total": running_sum(f"{side}_points") for side in SIDES}
    return build_game_ordering(periods, by=["period"]).scan(periods, **running_totals)


def compute_score_margins(timeline: DataFrame) -> DataFrame:
    """Add the home team's lead as `margin`, keeping only actions where both scores are known."""
    return timeline.withColumn("margin", try_subtract("home", "away")).filter(
        col("margin").isNotNull()
    )


def game_flow(timeline: DataFrame) -> DataFrame:
    """Summarize lead changes, ties and largest leads per game. `comeback` is the losing team's largest lead."""
    margin = col("margin")
    final_margin = col("final_margin")
    home_leads = when(margin != 0, margin > 0)
    margins = compute_score_margins(timeline)
    lagged = build_game_ordering(margins).scan(
        margins,
        previous_margin=previous_non_null(margin),
        home_led=previous_non_null(home_leads),
    )
    summary = lagged.groupBy("game_id").agg(
        max_by(margin, "seq").alias("final_margin"),
        count_if(home_leads != col("home_led")).alias("lead_changes"),
        count_if((margin == 0) & (col("previous_margin") != 0)).alias("times_tied"),
        greatest(F.max(margin), lit(0)).alias("largest_home_lead"),
        greatest(-F.min(margin), lit(0)).alias("largest_away_lead"),
    )
    comeback = when(final_margin > 0, col("largest_away_lead")).when(
        final_margin < 0, col("largest_home_lead")
    )
    return summary.withColumn("comeback", comeback)


def find_scoring_runs(timeline: DataFrame, min_points: int = 8) -> DataFrame:
    """Find runs in which one team scored at least `min_points` unanswered points."""
    scoring_plays = timeline.filter((col("points") > 0) & col("team_id").isNotNull())
    aggregations = alias_columns(
        start_seq=F.min("seq"),
        end_seq=F.max("seq"),
        points=F.sum("points"),
        scoring_plays=count("*"),
    )
    return (
        build_game_ordering(scoring_plays)
        .number_runs(scoring_plays, ["team_id"], "run_no")
        .groupBy("game_id", "run_no", "team_id")
        .agg(*aggregations)
        .filter(col("points") >= min_points)
        .select("game_id", "start_seq", "end_seq", "team_id", "points", "scoring_plays")
    )
