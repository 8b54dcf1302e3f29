"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, and the resulting word stream is split into equal-sized blocks.
Slot i of the mixture gets the i-th point of the van der Corput sequence (i with its bits reversed). The cumulative
targets map that point to a source, and a source's n-th slot receives its n-th block. Any contiguous range of slots
therefore matches the target proportions to within a few blocks, whereas the error of random sampling would grow with
the square root of the range's length.

Only IDs and sizes are shuffled. Running totals are computed blockwise, so no task processes an entire source.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playframe.functions.numbers import or_zero
from playframe.llm.tables import wrap_rows_in_struct, document_id
from playframe.llm.words import word_count
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import Ordering, running_count, running_sum
from playframe.operators.ranking import get_first_per_key
from playframe.operators.skew import Lookup, lookup_join
from playframe.storage.parquet import materialize, materialize_measured


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return an expression that maps each source name to its weight, using `default` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default))


def round_robin_weights(*weights: float) -> Column:
    """Return an expression that assigns `weights` round-robin to the sources, ordered by name with nulls last."""
    return lit([float(weight) for weight in weights])[col("number") % len(weights)]


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def compute_source_targets(
    sizes: DataFrame, weight: Column, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `number`, `source_size` and `target`. The windows only process one row per source.

    A target is the source's weight times a common scale factor, capped at `max_epochs` times the source's size.
    With sources sorted by when they reach the cap, capping any prefix gives a lower bound on the scale factor, and
    the correct prefix gives its exact value. The scale factor is therefore the maximum of these bounds.
    """
    sources = sizes.groupBy("source").agg(
        *alias_columns(source_size=F.sum("size"), documents=F.count("*"))
    )
    all_rows = Window.partitionBy(lit(0))
    numbered = sources.withColumn(
        "number", row_number().over(all_rows.orderBy(asc_nulls_last("source"))) - 1
    )
    weighted = numbered.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))

    cap = max_epochs * col("source_size")
    cap_window = all_rows.orderBy(try_divide(cap, "weight").asc_nulls_last(), "number")
    preceding_caps = or_zero(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    bound = try_divide(
        volume * F.sum("source_size").over(all_rows) - preceding_caps, remaining_weight
    )
    scale = or_zero(F.max("bound").over(all_rows))
    return (
        weighted.withColumn("bound", bound)
        .withColumn("target", least(cap, scale * col("weight")))
        .drop("bound")
    )


def schedule_blocks(sources: DataFrame, total_blocks: int) -> DataFrame:
    """Assign a `slot` to each `block` of each source `number`, given the per-source counts in `blocks`.

    The slot count is rounded up to a power of two, which spaces the points evenly and guarantees every source enough
    slots. A source's surplus slots come last and are left unused.
    """
    bits = max(total_blocks - 1, 1).bit_length()
    point = reduce(
        add,
        (shiftleft(shiftright("slot", bit) % 2, bits - 1 - bit) for bit in range(bits)),
    )
    slots = sources.sparkSession.range(2**bits).toDF("slot").withColumn("point", point)

    cumsum = F.sum("blocks").over(Window.partitionBy(lit(0)).orderBy("number"))
    low, high = (
        _integer_divide(end.cast("decimal(18)") * 2**bits, total_blocks)
        for end in (cumsum - col("blocks"), cumsum)
    )
    intervals = rename_project(
        sources.filter(col("blocks") > 0), "number", "blocks", low=low, high=high - 1
    )
    # Bin points and intervals into coarse cells so the range join can run as an equi-join.
    cell_bits = max(bits - 10, 0)
    cells = explode(
        sequence(shiftright("low", cell_bits), shiftright("high", cell_bits))
    )
    candidates = lookup_join(
        slots.withColumn("cell", shiftright("point", cell_bits)),
        intervals.withColumn("cell", cells),
        ["cell"],
        spread_by=["slot"],
    )
    assigned = candidates.filter(col("point").between(col("low"), col("high"))).select(
        "number", "blocks", "slot"
    )
    ranked = Ordering(["number"], ["slot"], shiftright("slot", bits // 2)).scan(
        assigned, rank=running_count()
    )
    return rename_project(
        ranked.filter(col("rank") <= col("blocks")),
        "number",
        "slot",
        block=col("rank") - 1,
    )


def _split_into_blocks(
    documents: DataFrame, count: int, block_size: int, seed: int
) -> DataFrame:
    """Split documents into spans, one per epoch and overlapping `block` of the source's word stream."""
    eligible = documents.filter((col("size") > 0) & (col("quota") > 0))
    last_epoch = _integer_divide(col("quota") - 1, col("source_size"))
    epochs = eligible.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    hashed = epochs.withColumn("lot", xxhash64("doc_id", "epoch", lit(seed)))
    shuffle_order = Ordering(
        ["number", "epoch"],
        ["lot", "doc_id"],
        shiftright("lot", 63 - count.bit_length() // 2),
    )
    end = col("epoch") * col("source_size") + col("up_to")
    with_offsets = shuffle_order.scan(hashed, up_to=running_sum("size"))
    with_offsets = with_offsets.withColumns(
        {"begin": end - col("size"), "end": least(end, "quota")}
    )

    blocks = sequence(
        _integer_divide(col("begin"), block_size),
        _integer_divide(col("end") - 1, block_size),
    )
    spans = with_offsets.filter(col("begin") < col("end")).withColumn(
        "block", explode(blocks)
    )
    span_start = greatest("begin", col("block") * block_size)
    return rename_project(
        spans,
        *("number", "block", "source", "doc_id", "epoch"),
        offset=span_start % block_size,
        start=span_start - col("begin"),
        length=least("end", (col("block") + 1) * block_size) - span_start,
    )


@dataclass(frozen=True)
class SourceMixture:
    """The result of `mix_sources`.

    `documents` holds each document's `size`, along with its source's `source_size` and `target`.

    `spans` defines the mixture: each row places `length` words of document `doc_id`, starting at word `start`, at
    word `offset` of block `slot`. `epoch` identifies the pass over the document's `source`.
    """

    documents: DataFrame
    spans: DataFrame

    def totals(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled from each document, including repeats."""
        sampled_words = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(sampled_words, "doc_id", "left").fillna({"taken": 0})

    def resample(self, documents: DataFrame) -> DataFrame:
        """Return the mixture as whole, unchanged rows, each repeated `round(taken / size)` times."""
        copies = F.round(try_divide("taken", "size")).cast("int")
        selected = materialize(
            rename_project(self.totals(), "doc_id", copies=copies).filter(
                col("copies") > 0
            )
        )
        deduped = get_first_per_key(
            wrap_rows_in_struct(documents, document_id(), _tiebreak_hash()),
            ["doc_id"],
            "precedence",
        )
        return (
            deduped.join(selected, "doc_id")
            .select("row", explode(sequence(lit(1), "copies")))
            .select("row.*")
        )


def _tiebreak_hash() -> Column:
    return xxhash64("text", "source").alias("precedence")


def mix_sources(
    documents: DataFrame,
    weight: Column,
    *,
    volume: float = 1.0,
    max_epochs: float = 2,
    block_size: int = 2_048,
    seed: int = 0,
) -> SourceMixture:
    """Allocate `volume` times the total word count across sources by `weight`, capped at `max_epochs` per source.

    `weight` is an expression over a source's `source`, `number` and `source_size`, such as `weights_by_name(...)`.
    A capped source's shortfall is redistributed to the others by weight. Each source contributes its target, rounded
    down to whole words. The result is deterministic for a given seed, regardless of partitioning.

    A null `source` is treated as a separate source. Null or blank text has size 0 and is never sampled. Rows are
    deduplicated deterministically by `doc_id`, and rows without one are ignored. Other columns are ignored. Empty
    input returns an empty mixture.
    """
    with_size = documents.select(
        document_id(), "source", word_count(col("text")).alias("size"), _tiebreak_hash()
    )
    sizes = Lookup.of(
        get_first_per_key(
            with_size.dropna(subset="doc_id"), ["doc_id"], "precedence"
        ).drop("precedence")
    )
    targets = compute_source_targets(
        sizes.table, weight, volume, max_epochs
    ).withColumn("quota", floor("target"))
    targets = targets.withColumn(
        "blocks", _integer_divide(col("quota") + block_size - 1, block_size)
    )
    sources, stats = materialize_measured(
        targets, count=F.count("*"), blocks=F.sum("blocks")
    )

    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("name")
    by_name = Lookup(sources.select(join_key, "*").drop("source"), stats["count"])
    with_targets = by_name.join(
        sizes.table.select(join_key, "*"),
        ["name"],
        spread_by=["doc_id"],
        counts="documents",
    )
    blocks = _split_into_blocks(with_targets, sizes.size, block_size, seed)
    spans = blocks.join(
        schedule_blocks(sources, stats["blocks"] or 1), ["number", "block"]
    )
    return SourceMixture(
        documents=with_targets.select(
            "doc_id", "source", "size", "source_size", "target"
        ),
        spans=spans.select(
            "slot", "offset", "source", "doc_id", "epoch", "start", "length"
        ),
    )
