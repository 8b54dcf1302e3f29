"""Nearest neighbours by cosine, without comparing all pairs.

Unit vectors are divided into cells around sampled centres, and crowded cells into blocks. A search
within its own block tells each vector how far its neighbours can be at most; its radius is a part of that
distance. A first pass visits a few near cells, which shortens the radius. A second pass visits all other
cells that may still lie within it, however many they are, so accuracy holds as the table grows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    pandas_udf,
    pmod,
    struct,
    transform,
    xxhash64,
)

from playframe.functions.numbers import l2_norm
from playframe.operators.columns import rename_project
from playframe.operators.ranking import get_top_ranked
from playframe.storage.parquet import materialize, materialize_measured

DEFAULT_PROBES = 32
DEFAULT_RADIUS_FACTOR = 0.6

# Bounds what is broadcast: about 9 MB of centres and 18 MB of boxes for 17 dimensions.
_MAX_CELLS = 65_536
_CELL_SIZE = 64
_CELLS_PER_TASK = 16
# In the first pass, a block chooses among the cells nearest to its own: this many for each probe.
_CANDIDATES_PER_PROBE = 8
# Bounds what a task holds: the similarities between two blocks take about 32 MB.
_BLOCK_SIZE = 2_000
# Vectors are compared with all centres in slices of this many.
_BATCH_SIZE = 128
# Closer than this, two unit vectors differ only by the error of floating point.
_EPSILON = 1e-7
# In place of a cell, a vector's own block. A visit to its own cell goes to the other blocks there.
_OWN_BLOCK = -1

# Two arrays of equal length: a vector's row in its block, and a cell that it visits.
_ProbePairs = tuple[np.ndarray, np.ndarray]


def find_cosine_neighbours(
    vectors: DataFrame,
    count: int,
    reach: float = DEFAULT_RADIUS_FACTOR,
    probes: int = DEFAULT_PROBES,
) -> DataFrame:
    """For each `id` with a non-zero `vector`: `neighbour_id`, `place` and exact `similarity` of its nearest.

    With `reach` 1 the result is exact. A neighbour rarely lies straight across a border, so the default finds
    nearly all of them. `probes` cells besides a vector's own are visited in the first pass, the rest in the second.
    """
    measured = vectors.withColumn("length", l2_norm("vector"))
    scaled = transform("vector", lambda value: value / col("length")).alias("vector")
    points, found = materialize_measured(measured.select("id", scaled), n=F.count("*"))
    context = vectors.sparkSession.sparkContext

    cell_count = min(math.ceil(found["n"] / _CELL_SIZE), _MAX_CELLS)
    sample = materialize(
        points.select("vector").distinct().orderBy(xxhash64("vector")).limit(cell_count)
    )
    centres = context.broadcast(np.array([row.vector for row in sample.collect()]))
    placed = materialize(_assign_cells(points, centres))

    # One row per cell, so at most _MAX_CELLS.
    blocks = placed.groupBy("cell").agg(
        ceil(F.count("*") / _BLOCK_SIZE).cast("int").alias("blocks")
    )
    members = placed.join(broadcast(blocks), "cell").withColumn(
        "block", pmod(F.hash("id"), "blocks")
    )
    block_counts = context.broadcast(dict(blocks.collect()))
    residents = members.groupBy("cell", "block").agg(
        collect_list(struct("id", "vector")).alias("all")
    )
    hosts = rename_project(
        residents, "cell", "block", hosts="all.id", host_vectors=flatten("all.vector")
    )
    # Few bytes mean much work here, so the number of tasks is not left to the size of the shuffle.
    tasks = max(cell_count // _CELLS_PER_TASK, context.defaultParallelism)

    def search(seekers: DataFrame, trips: Callable[..., _ProbePairs]) -> DataFrame:
        choose = partial(trips, count=count, reach=reach, probes=max(probes, count))
        visits = _plan_block_probes(seekers, centres, block_counts, choose).repartition(
            tasks, "cell", "block"
        )
        carried = "visitors", "visitor_vectors", "floors"
        arrivals = visits.groupBy("cell", "block").agg(
            collect_list(struct(*carried)).alias("all")
        )
        guests = {name: flatten(f"all.{name}") for name in carried}
        meetings = rename_project(arrivals, "cell", "block", **guests).join(
            hosts, ["cell", "block"]
        )
        return _best_per_visit(meetings, count)

    def nearest(candidates: DataFrame) -> DataFrame:
        ranked = get_top_ranked(
            candidates, ["id"], count, desc("similarity"), "neighbour_id"
        )
        return ranked.select("id", "neighbour_id", "place", "similarity")

    first = materialize(
        nearest(
            search(members.withColumn("floor", lit(-math.inf)), _select_initial_probes)
        )
    )
    floors = rename_project(
        first.where(col("place") == count), "id", floor="similarity"
    )
    remaining = partial(
        _select_remaining_probes,
        boxes=context.broadcast(_compute_bounding_boxes(placed, centres.value)),
    )
    better = search(
        members.join(floors, "id", "left").fillna({"floor": -math.inf}), remaining
    )
    # Both passes work out the first trips, and two machines may round a borderline one differently.
    return nearest(
        first.drop("place")
        .unionByName(better)
        .repartition("id")
        .dropDuplicates(["id", "neighbour_id"])
    )


def _assign_cells(points: DataFrame, centres: Broadcast) -> DataFrame:
    @pandas_udf("int")
    def nearest_centre(vectors: pd.Series) -> pd.Series:
        matrix = np.stack(vectors)
        slices = (
            matrix[start : start + _BATCH_SIZE]
            for start in range(0, len(matrix), _BATCH_SIZE)
        )
        return pd.Series(
            np.concatenate([(part @ centres.value.T).argmax(axis=1) for part in slices])
        )

    return points.withColumn("cell", nearest_centre("vector"))


def _compute_bounding_boxes(placed: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The least and the greatest value of every coordinate in every cell."""
    boxes = np.stack([centres, centres])
    values = [col("vector")[axis] for axis in range(centres.shape[-1])]
    corners = placed.groupBy("cell").agg(
        array(*map(F.min, values)), array(*map(F.max, values))
    )
    for cell, least, greatest in corners.collect():
        boxes[:, cell] = least, greatest
    return boxes


def _compute_search_radii(last_similarity: np.ndarray, reach: float) -> np.ndarray:
    return reach * np.sqrt(np.maximum(2 - 2 * last_similarity, 0))[:, None]


def _select_initial_probes(
    block: pd.DataFrame, centres: np.ndarray, count: int, reach: float, probes: int
) -> _ProbePairs:
    """To the own block, and to the nearest few cells within the radius that this block gives."""
    matrix = np.stack(block["vector"])
    own = centres[block["cell"].iat[0]]
    radii = np.full((len(matrix), 1), np.inf)
    if len(matrix) > count:
        # Every vector is its own nearest, hence one place further down.
        radii = _compute_search_radii(
            -np.partition(-(matrix @ matrix.T), count, axis=1)[:, count], reach
        )
    cells = np.argsort(-(centres @ matrix.mean(axis=0)))[
        : _CANDIDATES_PER_PROBE * probes
    ]
    behind_own = matrix @ (own - centres[cells]).T
    to_border = behind_own / np.maximum(
        np.linalg.norm(own - centres[cells], axis=1), _EPSILON
    )
    is_near = behind_own.argsort(axis=1).argsort(axis=1) <= probes
    rows, choices = np.nonzero(is_near & (to_border < radii) & (radii > _EPSILON))
    return np.append(rows, np.arange(len(matrix))), np.append(
        cells[choices], np.full(len(matrix), _OWN_BLOCK)
    )


def _select_remaining_probes(
    block: pd.DataFrame,
    centres: np.ndarray,
    boxes: Broadcast,
    count: int,
    reach: float,
    probes: int,
) -> _ProbePairs:
    """To every cell within the radius that a vector's `floor` gives, except those of its first trips.

    A cell's vectors lie in its box and behind its border with any other cell, so all of those must be in reach.
    """
    matrix = np.stack(block["vector"])
    radii = _compute_search_radii(block["floor"].to_numpy(), reach)
    radii[radii <= _EPSILON] = -np.inf
    first_rows, first_cells = _select_initial_probes(
        block, centres, count, reach, probes
    )
    across = centres[block["cell"].iat[0]] - centres
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), _EPSILON)
    remaining = []
    for start in range(0, len(matrix), _BATCH_SIZE):
        within = (
            matrix[start : start + _BATCH_SIZE] @ across.T
            < radii[start : start + _BATCH_SIZE]
        )
        for row, is_open in enumerate(within, start):
            visited = first_cells[(first_rows == row) & (first_cells != _OWN_BLOCK)]
            is_open[visited] = False
            cells = np.flatnonzero(is_open)
            to_box = np.linalg.norm(
                matrix[row] - matrix[row].clip(*boxes.value[:, cells]), axis=1
            )
            cells = cells[to_box < radii[row]]
            near, far = centres[visited], centres[cells]
            behind = (near @ matrix[row])[:, None] - far @ matrix[row]
            apart = np.sqrt(np.maximum(2 - 2 * near @ far.T, 0)) + _EPSILON
            remaining.append(cells[(behind < radii[row] * apart).all(axis=0)])
    return np.repeat(np.arange(len(matrix)), list(map(len, remaining))), np.concatenate(
        remaining
    )


def _plan_block_probes(
    seekers: DataFrame,
    centres: Broadcast,
    blocks: Broadcast,
    choose: Callable[[pd.DataFrame, np.ndarray], _ProbePairs],
) -> DataFrame:
    """One row per pair of blocks that have to meet, with the visitors' ids, vectors and similarities to beat."""

    def plan(key: tuple[int, int], block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id", ignore_index=True)
        ids = block["id"].to_numpy()
        matrix = np.stack(block["vector"])
        floors = block["floor"].to_numpy()
        rows, cells = choose(block, centres.value)
        by_cell = cells.argsort()
        visited, starts = np.unique(cells[by_cell], return_index=True)
        visits = []
        for cell, going in zip(visited.tolist(), np.split(rows[by_cell], starts[1:])):
            others = [
                (cell, number)
                for number in range(blocks.value.get(cell, 0))
                if (cell, number) != tuple(key)
            ]
            party = ids[going], matrix[going].ravel(), floors[going]
            visits += [
                (*host, *party) for host in ([key] if cell == _OWN_BLOCK else others)
            ]
        return pd.DataFrame(
            visits, columns=["cell", "block", "visitors", "visitor_vectors", "floors"]
        )

    schema = "cell int, block int, visitors array<bigint>, visitor_vectors array<double>, floors array<double>"
    spread = seekers.repartition(
        seekers.sparkSession.sparkContext.defaultParallelism, "cell", "block"
    )
    return spread.groupBy("cell", "block").applyInPandas(plan, schema)


def _best_per_visit(meetings: DataFrame, count: int) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for meeting in (meeting for batch in batches for meeting in batch.itertuples()):
            hosts, matrix = meeting.hosts, meeting.visitor_vectors.reshape(
                len(meeting.visitors), -1
            )
            for part in (
                slice(start, start + _BLOCK_SIZE)
                for start in range(0, len(matrix), _BLOCK_SIZE)
            ):
                visitors = meeting.visitors[part]
                similarity = (
                    matrix[part] @ meeting.host_vectors.reshape(len(hosts), -1).T
                )
                similarity[visitors[:, None] == hosts] = -np.inf
                kept = min(count, len(hosts))
                best = np.argpartition(-similarity, kept - 1, axis=1)[:, :kept]
                highest = np.take_along_axis(similarity, best, axis=1).clip(max=1)
                is_better = highest > meeting.floors[part, None]
                yield pd.DataFrame(
                    {
                        "id": np.repeat(visitors, is_better.sum(axis=1)),
                        "neighbour_id": hosts[best[is_better]],
                        "similarity": highest[is_better],
                    }
                )

    return meetings.mapInPandas(
        search, "id bigint, neighbour_id bigint, similarity double"
    )
