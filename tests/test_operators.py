"""Test the generic operators against brute-force implementations, with and without group splitting."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, floor, spark_partition_id, when
from pyspark.sql.types import NumericType

from playframe.operators import neighbours, per_game, ridge
from playframe.operators.columns import (
    map_columns,
    rename_project,
    select_columns,
    snake_case_columns,
)
from playframe.operators.graphs import compute_bipartite_distances, pagerank
from playframe.operators.ordered import (
    Ordering,
    previous_non_null,
    last_non_null,
    running_count,
    running_sum,
)
from playframe.operators.ranking import get_top_ranked
from playframe.operators.skew import MAX_GROUP_ROWS, salted_join
from playframe.operators.unions import union_positional, union_relaxed
from tests.support import assert_same_rows, count_scanned_rows, settings, collect_tuples

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def test_selects_columns_by_name_and_type(spark):
    schema = "GAME_ID string, PLAYER1_ID long, PLAYER1_TEAM_ID long, xLegacy long"
    df = snake_case_columns(spark.createDataFrame([("g", 1, 2, 3)], schema))
    assert select_columns(df, "player._id") == ["player1_id"]
    negated_df = map_columns(
        df, select_columns(df, ".*_id", NumericType), lambda value: -value
    )
    assert collect_tuples(negated_df) == [("g", -1, -2, 3)]
    assert rename_project(df, "game_id", x="x_legacy").first().asDict() == {
        "game_id": "g",
        "x": 3,
    }


def test_relaxed_union_widens_types_and_fills_missing_columns(spark):
    union_df = union_relaxed(
        [
            spark.createDataFrame(
                [(2012, 1, [1])], "YEAR long, share int, picks array<int>"
            ),
            spark.createDataFrame(
                [(0.5, "Undrafted", ["x"])],
                "share double, year string, picks array<string>",
            ),
            spark.createDataFrame([(True,)], "`a.b` boolean"),
        ]
    )
    assert union_df.columns == ["year", "share", "picks", "a.b"]
    assert collect_tuples(union_df) == [
        (None, None, None, True),
        ("2012", 1.0, ["1"], None),
        ("Undrafted", 0.5, ["x"], None),
    ]


def test_positional_union_uses_first_input_names_and_rejects_column_count_mismatch(
    spark,
):
    first_df = spark.createDataFrame([(1, "a")], "n long, s string")
    second_df = spark.createDataFrame([("b", 2)], "s string, n long")
    assert collect_tuples(union_positional([first_df, second_df]), "n", "s") == [
        ("1", "a"),
        ("b", "2"),
    ]
    with pytest.raises(ValueError, match="same number of columns"):
        union_positional([first_df, second_df.drop("n")])


@pytest.mark.parametrize("block_length", [None, 1, 7])
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_python_loop(spark, block_length, descending):
    rng = random.Random(3)
    keys = ["a", "a", "b", None]
    values = [None, None, 1, 1, -4]
    rows = [
        (rng.choice(keys), position, rng.choice(values)) for position in range(-40, 60)
    ]
    block_expr = block_length and floor(col("place") / block_length)
    ordering = Ordering(["key"], ["place"], block_expr, descending)
    deduped_df = ordering.drop_copies(
        spark.createDataFrame(rows + rows[::3], "key string, place int, value long")
    )
    actual_df = ordering.scan(
        deduped_df,
        last=last_non_null("value"),
        before=previous_non_null("value"),
        total=running_sum("value"),
        n=running_count(),
    )
    actual_df = ordering.trailing_sum(
        ordering.number_runs(actual_df, ["value"], "run"),
        col("value"),
        4,
        "n",
        "recent",
    )

    expected = []
    history_by_key = defaultdict(list)
    run_counts = defaultdict(int)
    for key, position, value in reversed(rows) if descending else rows:
        history = history_by_key[key]
        previous = next((x for x in reversed(history) if x), None)
        run_counts[key] += history[-1:] != [value]
        total = sum(filter(None, [*history, value]))
        trailing_total = sum(filter(None, history[-4:]))
        expected.append(
            (
                key,
                position,
                value,
                value or previous,
                previous,
                total,
                len(history) + 1,
                run_counts[key],
                trailing_total,
            )
        )
        history.append(value)
    assert_same_rows(actual_df, spark.createDataFrame(expected, actual_df.schema))


@pytest.mark.parametrize("listed_games", [200, 0])
def test_deduplicates_heavily_duplicated_games_and_flags_only_long_games(
    spark, monkeypatch, listed_games
):
    monkeypatch.setattr(per_game, "_MAX_LISTED", listed_games)
    distinct_rows = [
        *(("long", seq) for seq in range(-1, 70)),
        ("piled", 0),
        ("short", 0),
    ]
    feed_df = spark.createDataFrame(
        distinct_rows + [("piled", 0)] * 99 + [("short", 0)], "game_id string, seq int"
    )
    with settings(spark, {MAX_GROUP_ROWS: 50}):
        profiled_df = per_game.profile_feed(feed_df)
        assert collect_tuples(per_game.drop_copies(feed_df)) == distinct_rows
    assert profiled_df.where("game_id = 'piled'").count() == 1
    assert per_game.long_games(profiled_df.groupBy("game_id").count()) == ["long"]
    assert collect_tuples(per_game.count_distinct_plays(feed_df, "plays")) == [
        ("long", 71),
        ("piled", 1),
        ("short", 1),
    ]


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, hot_key):
    skewed_df = spark.range(6000).withColumn(
        "key", when(col("id") < 4000, hot_key).otherwise(col("id"))
    )
    lookup_df = spark.createDataFrame(
        [(7, "x"), (5000, "y"), (5000, "z"), (None, "null")], "key long, label string"
    )
    with settings(spark, {MAX_GROUP_ROWS: 50, **NO_BROADCAST_OR_AQE_CONF}):
        for how in ("inner", "left"):
            joined_df = salted_join(
                skewed_df, lookup_df, ["key"], how, spread_by=["id"]
            )
            assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        assert (
            max(
                count
                for _, count in joined_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 1500
        )


def test_top_ranked_keeps_all_ties_at_same_rank(spark):
    df = spark.createDataFrame([("a", n) for n in (9, 8, 8, 8, 7)], "key string, n int")
    assert collect_tuples(get_top_ranked(df, ["key"], 2, desc("n")), "place") == [
        (1,),
        (2,),
        (2,),
        (2,),
    ]


def test_pagerank_handles_hub_dangling_node_and_node_without_inlinks(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 12)] + [
        (leaf, 0, 1) for leaf in range(2, 13)
    ]
    adjacency = np.zeros((13, 13))
    adjacency[1] = 1
    for source, target, weight in edges:
        adjacency[source, target] = weight
    scores = np.full(13, 1 / 13)
    for _ in range(3):
        scores = 0.15 / 13 + 0.85 * (scores / adjacency.sum(axis=1)) @ adjacency
    with settings(spark, {MAX_GROUP_ROWS: 4, **NO_BROADCAST_OR_AQE_CONF}):
        actual_df = pagerank(
            spark.createDataFrame(edges, "source long, target long, weight long"),
            iterations=3,
        )
    assert [score for _, score in collect_tuples(actual_df)] == pytest.approx(
        scores, abs=1e-12
    )


def test_bfs_traverses_long_chain_through_hot_group(spark):
    chain_rows = [
        (member, group) for group in range(6) for member in (group, group + 1)
    ]
    hot_group_rows = [(member, 3) for member in range(100, 130)]
    memberships_df = spark.createDataFrame(
        [*chain_rows, *hot_group_rows, (50, 50)], "member long, group long"
    )
    with settings(spark, {MAX_GROUP_ROWS: 4}):
        distances = dict(
            compute_bipartite_distances(
                memberships_df, spark.range(1).toDF("member")
            ).collect()
        )
    assert distances == {member: member for member in range(7)} | {
        member: 4 for member, _ in hot_group_rows
    }


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_ridge_matches_dense_solution(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(ridge, "_MAX_BROADCAST_UNKNOWNS", broadcast_limit)
    rng = np.random.default_rng(5)
    design = rng.normal(size=(40, 6)) * (
        rng.random((40, 6)) < [1, 0.3, 0.3, 0.3, 0.3, 0.3]
    )
    weight = rng.integers(1, 50, 40)
    target = rng.normal(size=40)
    terms = [
        (int(i), int(j), float(design[i, j]), int(weight[i]), float(target[i]))
        for i, j in np.argwhere(design)
    ]
    terms_df = spark.createDataFrame(
        terms, "i int, j int, factor double, weight long, target double"
    )
    with settings(spark, {MAX_GROUP_ROWS: 20}):
        actual = collect_tuples(
            ridge.solve_ridge(terms_df, ["i"], ["j"], penalty=2.0, tolerance=1e-6),
            "j",
            "coefficient",
        )
    expected = np.linalg.solve(
        design.T * weight @ design + 2 * np.eye(6), design.T * weight @ target
    )
    assert [coefficient for _, coefficient in actual] == pytest.approx(
        expected, abs=1e-6
    )


def test_ridge_iteration_scans_one_row_per_observation_without_sorting(
    spark, monkeypatch, capsys
):
    rng = np.random.default_rng(6)
    design = rng.normal(size=(200, 4)) * (rng.random((200, 4)) < [1, 0.9, 0.9, 0.9])
    target = rng.normal(size=200)
    terms = [
        (int(i), int(j), float(design[i, j]), 1, float(target[i]))
        for i, j in np.argwhere(design)
    ]
    terms_df = spark.createDataFrame(
        terms, "i int, j int, factor double, weight long, target double"
    )
    original_materialize = ridge.materialize_measured
    iteration_dfs = []

    def spy_materialize(df, **aggregates):
        if "curvature" in aggregates:
            iteration_dfs.append(df)
        return original_materialize(df, **aggregates)

    monkeypatch.setattr(ridge, "materialize_measured", spy_materialize)
    actual = collect_tuples(
        ridge.solve_ridge(terms_df, ["i"], ["j"], penalty=2.0, tolerance=1e-6),
        "j",
        "coefficient",
    )
    expected = np.linalg.solve(design.T @ design + 2 * np.eye(4), design.T @ target)
    assert [coefficient for _, coefficient in actual] == pytest.approx(
        expected, abs=1e-6
    )
    iteration_dfs[-1].explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "Sort" not in plan
    assert 200 <= count_scanned_rows(iteration_dfs[-1]) < 250


def check_knn_precision(spark, vectors: np.ndarray, **options) -> float:
    """Validate a k-NN search with k=5 and return the fraction of results that are true nearest neighbours."""
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, vector array<double>"
    )
    actual_pdf = (
        neighbours.find_cosine_neighbours(vectors_df, 5, **options)
        .toPandas()
        .sort_values(["id", "place"])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_similarity = unit_vectors @ unit_vectors.T
    np.fill_diagonal(exact_similarity, -np.inf)
    k = min(5, len(vectors) - 1)
    assert actual_pdf["place"].tolist() == list(range(1, k + 1)) * len(vectors)
    assert not actual_pdf.duplicated(["id", "neighbour_id"]).any()
    assert np.allclose(
        actual_pdf["similarity"],
        exact_similarity[actual_pdf["id"], actual_pdf["neighbour_id"]],
        rtol=0,
        atol=1e-12,
    )
    return (
        actual_pdf["similarity"]
        >= np.sort(exact_similarity)[actual_pdf["id"], -k] - 1e-9
    ).mean()


def test_knn_has_high_precision_on_random_vectors(spark):
    assert (
        check_knn_precision(spark, np.random.default_rng(1).normal(size=(4000, 17)))
        > 0.97
    )


def test_knn_is_exact_at_full_reach_with_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_SIZE", 60)
    vectors = np.random.default_rng(2).random((900, 4))
    vectors[:300] = vectors[0]
    assert check_knn_precision(spark, vectors, reach=1.0, probes=len(vectors)) == 1


def test_knn_searches_all_cells_within_reach_regardless_of_probe_count(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_CELL_SIZE", 8)
    vectors = np.random.default_rng(4).normal(size=(2400, 17))
    assert check_knn_precision(spark, vectors) > 0.97
    assert check_knn_precision(spark, vectors, reach=1.0, probes=1) == 1


def test_knn_comparisons_per_player_less_than_double_at_10x_scale(spark, monkeypatch):
    original_best_per_visit = neighbours._best_per_visit
    comparison_counts = []

    def spy_best_per_visit(block_pairs_df, k):
        comparison_counts[-1] += (
            block_pairs_df.selectExpr("sum(size(visitors) * size(hosts))").first()[0]
            or 0
        )
        return original_best_per_visit(block_pairs_df, k)

    monkeypatch.setattr(neighbours, "_best_per_visit", spy_best_per_visit)
    rng = np.random.default_rng(3)
    role_shares = rng.dirichlet(40 * rng.dirichlet(np.ones(17)), 100_000)
    counts = rng.multinomial(rng.integers(50, 2_000, len(role_shares)), role_shares)
    for unit_vectors in (
        counts[:size] / np.linalg.norm(counts[:size], axis=1, keepdims=True)
        for size in (10_000, 100_000)
    ):
        players_df = spark.createDataFrame(
            pa.table({"id": np.arange(len(unit_vectors)), "vector": list(unit_vectors)})
        )
        comparison_counts.append(0)
        actual_pdf = (
            neighbours.find_cosine_neighbours(players_df, 5)
            .where("id < 300")
            .toPandas()
        )
        fifth_nearest = np.sort(unit_vectors[:300] @ unit_vectors.T)[:, -6]
        assert (
            actual_pdf["similarity"] >= fifth_nearest[actual_pdf["id"]] - 1e-9
        ).mean() > 0.9
    assert comparison_counts[1] / 100_000 < 2 * comparison_counts[0] / 10_000


def test_knn_returns_all_other_vectors_when_fewer_than_k(spark):
    assert (
        check_knn_precision(spark, np.array([[1.0, 0.0], [1.0, 0.0], [0.0, 2.0]])) == 1
    )
