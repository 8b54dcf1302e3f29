"""Test license detection across formatting and spelling variants. All copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count_distinct

from playframe.llm.license_texts import (
    FULL_TEXT_DIGESTS,
    ALL_RIGHTS_RESERVED_ID,
    LICENSE_TEXTS,
)
from playframe.llm.licenses import (
    normalize_license_text,
    build_default_catalog,
    read_catalog,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

NO_LICENSE = ([], None, None)
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def format_block_comment(text: str, width: int) -> str:
    paragraphs = (
        textwrap.fill(paragraph, width, break_long_words=False)
        for paragraph in text.split("\n\n")
    )
    return (
        "/*\n"
        + textwrap.indent("\n\n".join(paragraphs), " * ", lambda _: True).replace(
            "\n", "\r\n"
        )
        + "\n */"
    )


CASES = {
    "titled": (
        f"MIT License\n\nCopyright (c) 2021 Ann Example\n\n{LICENSE_TEXTS['MIT']}",
        (["MIT"], "permissive", "text"),
    ),
    "respelled": (
        LICENSE_TEXTS["Apache-2.0"]
        .replace("License", "Licence")
        .replace(" and ", " & ")
        .replace("http", "https")
        .upper(),
        (["Apache-2.0"], "permissive", "text"),
    ),
    "reserved but granted": (
        "© 1999-2004 Example Ltd. All rights reserved.\n"
        + LICENSE_TEXTS["BSD-3-Clause"].replace("1.", "*").replace("2.", "(b)"),
        (["BSD-3-Clause"], "permissive", "text"),
    ),
    "altered": (
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        NO_LICENSE,
    ),
    "a paragraph of a text": (
        f"{generate_random_text(1, 50)}\n\n{LICENSE_TEXTS['MPL-2.0']}\n\nMore",
        (["MPL-2.0"], "copyleft", "passage"),
    ),
    "the end of a long text": (
        f"{generate_random_text(1, 200_000)}\nThis work is licensed under the GNU General Public Licence, v3.0",
        (["GPL-3.0"], "copyleft", "passage"),
    ),
    "two notices": (
        "# SPDX-License-Identifier: MIT\ncode\nLicensed under CC BY-NC 4.0.\nLicense: MIT",
        (["CC-BY-NC-4.0", "MIT"], "restricted", "passage"),
    ),
    "after a copyright": (
        "Hi\nCopyright 2020 Bo. Released under the ISC license",
        (["ISC"], "permissive", "passage"),
    ),
    "reserved": (
        "Hello\nCopyright © 2020 Bo. All Rights Reserved",
        ([ALL_RIGHTS_RESERVED_ID], "restricted", "passage"),
    ),
    "denied": (
        "This work is not licensed under the MIT License.\nMIT\nI studied the MIT License.",
        NO_LICENSE,
    ),
    **{
        f"odd {index}": (text, NO_LICENSE) for index, text in enumerate(EDGE_CASE_TEXTS)
    },
}


@pytest.fixture(scope="module")
def findings(spark) -> dict[str, tuple]:
    input_df = with_conflicting_columns(
        documents(spark, enumerate(text for text, _ in CASES.values()))
    )
    results = collect_tuples(
        scan_licenses(input_df), "doc_id", "licenses", "category", "scope"
    )
    return dict(zip(CASES, (row[1:] for row in results)))


@pytest.mark.parametrize("name", CASES)
def test_detects_license_only_when_normalized_text_matches(findings, name):
    assert findings[name] == CASES[name][1]


def test_detects_standard_licenses_at_any_wrap_width(spark):
    wrapped_texts = [
        (name, format_block_comment(text, width))
        for name, text in LICENSE_TEXTS.items()
        for width in range(20, 100)
    ]
    input_df = documents(spark, enumerate(text for _, text in wrapped_texts))
    actual = collect_tuples(scan_licenses(input_df), "doc_id", "licenses", "scope")
    assert actual == [
        (doc_id, [name], "text") for doc_id, (name, _) in enumerate(wrapped_texts)
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="The system keeps no copies of the common licences",
)
def test_long_licenses_match_as_full_text_unless_altered(spark):
    valid_variants, altered_variants = [], []
    for name in FULL_TEXT_DIGESTS:
        text = (
            SYSTEM_LICENSES_DIR / (name.removesuffix(".0") if "GPL" in name else name)
        ).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        respelled = f"Copyright (C) 2020 Ann Example\n{text}".replace(
            "icense", "icence"
        ).replace("\n", "\r\n# ")
        valid_variants += [
            (name, variant) for variant in (text, terms, respelled.upper())
        ]
        altered_variants.append((name, text.replace(" not ", " also ")))
    input_df = documents(
        spark, enumerate(text for _, text in valid_variants + altered_variants)
    )
    actual = collect_tuples(
        scan_licenses(input_df).filter("scope = 'text'"), "doc_id", "licenses"
    )
    assert actual == [
        (doc_id, [name]) for doc_id, (name, _) in enumerate(valid_variants)
    ]


def test_reads_catalog_from_directory(spark, tmp_path):
    for category, name, text in [
        ("restricted", "House-1.0", "For our\neyes only."),
        ("permissive", "Gift", "Take it"),
    ]:
        (tmp_path / category).mkdir()
        (tmp_path / category / f"{name}.txt").write_text(text)
    input_df = documents(
        spark,
        enumerate(["For our eyes only", "A poem\nTake it!", LICENSE_TEXTS["MIT"]]),
    )
    actual = collect_tuples(
        scan_licenses(input_df, read_catalog(spark, str(tmp_path))),
        "doc_id",
        "licenses",
        "category",
    )
    assert actual == [
        (0, ["House-1.0"], "restricted"),
        (1, ["Gift"], "permissive"),
        (2, [], None),
    ]


def test_default_catalog_has_no_normalized_text_collisions(spark):
    license_counts_df = (
        build_default_catalog(spark)
        .groupBy(normalize_license_text(col("text")))
        .agg(count_distinct("license").alias("n"))
    )
    assert license_counts_df.filter("n > 1").isEmpty()


def test_custom_catalog_with_duplicate_and_null_doc_ids(spark):
    catalog_rows = [
        ("House", "restricted", "For our eyes only."),
        ("Later", None, "for our EYES only"),
        ("Blank", None, "!"),
    ]
    catalog_df = spark.createDataFrame(
        catalog_rows, "license string, category string, text string"
    )
    rows = [
        (1, "FOR OUR EYES ONLY"),
        (1, "FOR OUR EYES ONLY"),
        (1, ""),
        (None, "for our\neyes only"),
    ]
    result_df = scan_licenses(documents(spark, rows), catalog_df)
    assert collect_tuples(result_df, "doc_id", "licenses") == [
        (None, ["House"]),
        (1, []),
        (1, ["House"]),
    ]
