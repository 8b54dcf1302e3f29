"""Test rule-based PII detection against Python regexes, and pattern-based discovery. All identifiers are synthetic."""

import random
import re

from pyspark.sql.functions import col, size

from playframe.llm.pii import DISCOVERED_KIND, detect_pii, redact_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_tuples


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit << index % 2, 10))
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"ab_%@@..--++  ()\n😀é٣07",
    "255",
    "256",
    "0" * 22,
    "1.2.",
    "x@y.z",
    "4111 1111 1111 1111",
    "55501",
]


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_discovered_pii(spark, texts: list[str], **options) -> set[str]:
    results = detect_pii(documents(spark, enumerate(texts)), **options).collect()
    return {
        row.text[span.start : span.end]
        for row in results
        for span in row.spans
        if span.kind == DISCOVERED_KIND
    }


def test_rules_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(1_500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "+4222222222222",
        "😀 +1 (555) 010-0199.",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[-1]), (None, texts[-2])]
    results = detect_pii(with_conflicting_columns(documents(spark, rows))).collect()
    assert sorted(((row.doc_id, row.text) for row in results), key=repr) == sorted(
        rows, key=repr
    )
    for row in results:
        assert [
            span[:3] for span in row.spans if span.kind != DISCOVERED_KIND
        ] == find_reference_spans(row.text)
        for discovered in (span for span in row.spans if span.kind == DISCOVERED_KIND):
            assert (
                sum(
                    discovered.start < span.end and span.start < discovered.end
                    for span in row.spans
                )
                == 1
            )
    assert {span.kind for row in results for span in row.spans} >= set(REFERENCE_RULES)


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000 + "b",
        "at 1.2.3.4, " * 30_000,
    ]
    pii_df = detect_pii(documents(spark, enumerate(texts)))
    assert collect_tuples(pii_df, "doc_id", size("spans")) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 30_000),
    ]


def test_bootstraps_patterns_and_identifiers_from_seeds(spark):
    texts = [f"Please call me at +1 555 010 01{n:02d} today" for n in range(40)]
    texts += [
        f"Or call me at 555-02{n:02d} tonight. Pager: 555-02{n:02d}" for n in range(8)
    ]
    texts += [f"Pager: +1 555 010 01{n:02d}" for n in range(2)] + ["Pager: PG-77812"]
    texts += [f"Order number A-1000{n} was sent" for n in range(30)] + [
        "Order number +1 555 010 0100 was sent"
    ]
    texts += ["Do not call me at 999.1.1.1 or call me at night"]
    local_numbers = {f"555-02{n:02d}" for n in range(8)}
    assert (
        collect_discovered_pii(spark, texts, iterations=1, min_confidence=0.6)
        == local_numbers
    )
    assert collect_discovered_pii(spark, texts, min_confidence=0.6) == local_numbers | {
        "PG-77812"
    }


def test_unknown_identifiers_penalize_pattern_less_than_invalid_matches(spark):
    # The addresses, handles and codes are synthetic.
    handles = {f"@handle{n}" for n in range(50)}
    pagers = {f"PG-100{n}" for n in range(100)}
    values_by_prefix = {
        "contact me at": [*(f"user{n}@example.com" for n in range(50)), *handles],
        "pager": [*(f"+1 555 010 01{n:02d}" for n in range(20)), *pagers],
        "version": [
            *(f"{first_octet}.0.0.{n}" for first_octet in (10, 999) for n in range(20)),
            "BUILD-77812",
        ],
        "the": [
            *(f"desk{n}@example.com" for n in range(5)),
            *(f"PART-{n:04d}" for n in range(200)),
        ],
    }
    texts = [
        f"{prefix} {value}"
        for prefix, values in values_by_prefix.items()
        for value in values
    ]
    assert collect_discovered_pii(spark, texts) == handles | pagers


def test_duplicates_of_single_seed_do_not_create_pattern(spark):
    assert (
        collect_discovered_pii(
            spark, ["write to ann@example.com"] * 50 + ["write to ROOM-1234"]
        )
        == set()
    )


def test_redaction_covers_overlapping_spans(spark):
    rows = enumerate(
        ["😀 ann@example.com or +4222222222222, 10.0.0.1", "nothing", None]
    )
    pii_df = detect_pii(documents(spark, rows), iterations=0)
    redacted = collect_tuples(pii_df, "doc_id", redact_spans(col("text"), col("spans")))
    assert redacted == [(0, "😀 <email> or <phone>, <ip>"), (1, "nothing"), (2, None)]
