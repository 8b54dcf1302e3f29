"""PII detection: regex rules produce seeds, and the context around the seeds is used to discover more identifiers.

This is bootstrapping as in DIPRE and Snowball (Brin, 1998; Agichtein and Gravano, 2000). A pattern is the context
around a slot, such as "call me at _". Patterns and the instances seen in their slots form a bipartite graph, over
which confidence is propagated: patterns are scored by their instances, and instances by the trusted patterns
they match. The implementation uses only built-in Spark functions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    forall,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from playframe.llm.tables import document_id, document_key, text_or_empty
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.skew import lookup_join
from playframe.storage.parquet import materialize, materialize_measured

DISCOVERED_KIND = "identifier"
_CONTEXT_LENGTH = 48


class _DetectionRule(NamedTuple):
    """A regex rule. `ruling` returns true for a valid match, false for a known false positive, and null otherwise."""

    kind: str
    pattern: str
    needs: str
    ruling: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    values = transform(split(reverse(_extract_digits(match)), ""), luhn_value)
    passes_luhn = (
        aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0
    )
    return when(length(_extract_digits(match)).between(13, 19), passes_luhn)


def _is_phone(match: Column) -> Column:
    return when(length(_extract_digits(match)).between(9, 15), True)


# Lookbehinds and possessive quantifiers do not change the matches. They ensure linear time and bounded stack depth.
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_DETECTION_RULES = (
    _DetectionRule(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        isnotnull,
    ),
    _DetectionRule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip
    ),
    _DetectionRule("card", r"[0-9](?:[ -]?[0-9])++", "", _is_card),
    _DetectionRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
    # Candidates for a pattern's slot: tokens of 6 to 128 characters that contain a digit or an @.
    _DetectionRule(
        DISCOVERED_KIND,
        r"(?<![\p{L}0-9._@/-])(?=[A-Za-z._/-]*+[0-9@])[A-Za-z0-9@][A-Za-z0-9._@/-]{4,126}[A-Za-z0-9]"
        r"(?![._@/-]*+[\p{L}0-9])",
        "",
        lambda _: lit(None).cast("boolean"),
    ),
)
PII_KINDS = tuple(rule.kind for rule in _DETECTION_RULES)
SEED_KINDS = PII_KINDS[:-1]


def _extract_matches(rule: _DetectionRule) -> Column:
    """Return a struct with all matches of a rule and the text segments around them."""
    text = when(col("text").contains(rule.needs), col("text"))
    fields = alias_columns(
        kind=lit(rule.kind),
        matches=regexp_extract_all(text, lit(rule.pattern), 0),
        gaps=split(text, rule.pattern),
    )
    return struct(*fields)


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return every seed, known false positive and candidate, with its code point offsets and surrounding context.

    Candidates that overlap a seed or a known false positive are dropped, since the rules have already labeled them.
    """
    prefiltered = documents.select(document_key(), text_or_empty()).filter(
        col("text").rlike("[0-9@]")
    )
    by_rule = prefiltered.select(
        "document", inline(array(*map(_extract_matches, _DETECTION_RULES)))
    )
    before, after = (get("gaps", col("number") + offset) for offset in (0, 1))
    matches = rename_project(
        by_rule.select("*", posexplode("matches").alias("number", "match")),
        *("document", "kind", "number", "match"),
        advance=length(before) + length("match"),
        before=right(before, lit(_CONTEXT_LENGTH)),
        after=left(after, lit(_CONTEXT_LENGTH)),
    )
    deduplicated = matches.distinct().repartition("document")
    end = F.sum("advance").over(
        Window.partitionBy("document", "kind").orderBy("number")
    )
    is_seed = coalesce(
        *(
            when(col("kind") == rule.kind, rule.ruling(col("match")))
            for rule in _DETECTION_RULES
        )
    )
    mentions = deduplicated.withColumns(
        {"start": end - length("match"), "end": end, "is_seed": is_seed}
    )

    is_labeled = col("is_seed").isNotNull()
    forward_window = Window.partitionBy("document").orderBy("start", is_labeled.desc())
    backward_window = Window.partitionBy("document").orderBy(
        desc("start"), is_labeled.desc()
    )
    overlaps = (
        F.max(when(is_labeled, col("end"))).over(forward_window) > col("start")
    ) | (F.min(when(is_labeled, col("start"))).over(backward_window) < col("end"))
    is_candidate = (col("kind") == DISCOVERED_KIND) & ~col("overlaps").eqNullSafe(True)
    return (
        mentions.withColumn("overlaps", overlaps)
        .filter(is_labeled | is_candidate)
        .drop("number", "advance", "overlaps")
    )


def _instance_hash() -> Column:
    return xxhash64(lower("match")).alias("instance")


def _extract_context_patterns() -> Column:
    """Return a mention's context patterns: one preceding word, two preceding words, and one word on each side."""
    word, separator = r"\p{L}+", r"[^\p{L}0-9\n]{1,4}"
    prev_word, prev_two_words, next_word = (
        regexp_substr(lower(side), lit(pattern))
        for side, pattern in (
            ("before", rf"{word}{separator}\z"),
            ("before", rf"{word}{separator}{word}{separator}\z"),
            ("after", rf"\A{separator}{word}"),
        )
    )
    slot = lit("_")
    return array_compact(
        array(
            concat(prev_word, slot),
            concat(prev_two_words, slot),
            concat(prev_word, slot, next_word),
        )
    )


def build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """Build one edge per distinct (`pattern`, `instance`) pair, so that duplicate texts add no evidence."""
    edges = mentions.select(
        _instance_hash(),
        "is_seed",
        explode(_extract_context_patterns()).alias("pattern"),
    )
    return edges.groupBy("pattern", "instance").agg(F.max("is_seed").alias("is_seed"))


def select_trusted_patterns(
    graph: DataFrame, min_support: int, min_confidence: float, unlabeled_weight: float
) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds, with their `confidence`.

    Confidence is the mean `belief` of a pattern's instances, smoothed with one extra negative. At least
    `min_support` instances must have a positive belief. A known false positive counts fully against a pattern.
    An unlabeled instance may be undiscovered PII, so it counts only with `unlabeled_weight`, which is still
    enough to reject generic patterns that precede arbitrary tokens.
    """
    weight = count("belief") + unlabeled_weight * count_if(col("belief").isNull())
    scored = graph.groupBy("pattern").agg(
        *alias_columns(
            support=count_if(col("belief") > 0),
            confidence=F.sum("belief") / (weight + 1),
        )
    )
    is_trusted = (col("support") >= min_support) & (
        F.round("confidence", 9) >= min_confidence
    )
    return scored.filter(is_trusted).select("pattern", "confidence")


def bootstrap_beliefs(
    graph: DataFrame,
    iterations: int,
    min_support: int,
    min_confidence: float,
    unlabeled_weight: float,
) -> DataFrame:
    """Compute the `belief` for each unlabeled `instance` that matches a trusted pattern.

    Seeds have belief 1 and known false positives 0. Any other instance takes the highest confidence among the
    patterns it matches, and supports further patterns in the next iteration. The patterns of one mention overlap,
    so they are not combined as independent evidence.
    """
    graph = materialize(graph)
    candidates = graph.filter(col("is_seed").isNull())
    scored_graph = graph.withColumn("belief", col("is_seed").cast("double"))
    n_discovered = 0
    beliefs = candidates.select("instance", lit(0.0).alias("belief")).limit(0)
    for _ in range(iterations):
        patterns = select_trusted_patterns(
            scored_graph, min_support, min_confidence, unlabeled_weight
        )
        matched = lookup_join(candidates, patterns, ["pattern"], spread_by=["instance"])
        beliefs, metrics = materialize_measured(
            matched.groupBy("instance").agg(F.max("confidence").alias("belief")),
            count=count("*"),
        )
        if metrics["count"] == n_discovered:
            break
        n_discovered = metrics["count"]
        scored_graph = lookup_join(
            graph, beliefs, ["instance"], "left", spread_by=["pattern"]
        )
        scored_graph = scored_graph.withColumn(
            "belief", coalesce(col("is_seed").cast("double"), "belief")
        )
    return beliefs


def detect_pii(
    documents: DataFrame,
    *,
    iterations: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.7,
    unlabeled_weight: float = 0.05,
) -> DataFrame:
    """Detect PII and return `doc_id`, `text` and `spans` for each input row.

    Each span has a `kind`, `start`, exclusive `end` (in code points) and `confidence`. Spans are sorted by kind, in
    `PII_KINDS` order, then by start. The rules detect email addresses, IPv4 addresses, card numbers that pass the
    Luhn check and international phone numbers, with confidence 1; spans from different rules may overlap. Spans
    discovered by bootstrapping have the kind `identifier` and never overlap another span.

    Texts are searched in full. A null or empty text has no spans. Every row gets the spans of its own text, even if
    the row is a duplicate or its `doc_id` is null or not unique. Other columns are ignored, and empty input gives
    empty output.
    """
    mentions = materialize(find_mentions(documents))
    beliefs = bootstrap_beliefs(
        build_pattern_graph(mentions),
        iterations,
        min_support,
        min_confidence,
        unlabeled_weight,
    )
    candidates = mentions.filter(col("is_seed").isNull()).select("*", _instance_hash())
    discovered = lookup_join(candidates, beliefs, ["instance"], spread_by=["document"])
    spans = (
        mentions.filter("is_seed")
        .withColumn("belief", lit(1.0))
        .unionByName(discovered.drop("instance"))
    )

    span = struct("kind", "start", "end", col("belief").alias("confidence")).alias(
        "span"
    )
    ranked_span = struct(array_position(lit(list(PII_KINDS)), col("kind")), span)
    document_spans = spans.groupBy("document").agg(
        sort_array(collect_list(ranked_span))["span"].alias("spans")
    )
    # Materialize the spans so that Spark can broadcast them if they are small, or else split skewed partitions.
    joined = documents.select(document_id(), "text", document_key()).join(
        materialize(document_spans), "document", "left"
    )
    return joined.select("doc_id", "text", coalesce("spans", array()).alias("spans"))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as `<email>`. Overlapping spans are merged."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = when(
            span["start"] >= acc["end"],
            format_string("%s<%s>", preceding_text, span["kind"]),
        )
        return struct(
            *alias_columns(
                text=concat_ws("", acc["text"], segment),
                end=greatest(acc["end"], span["end"]),
            )
        )

    sort_fields = ("start", "end", "kind")
    sorted_spans = sort_array(
        transform(
            spans,
            lambda span: struct(*(span[name].alias(name) for name in sort_fields)),
        )
    )
    initial = struct(*alias_columns(text=lit(""), end=lit(0).cast("long")))
    return aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )
