"""License detection by matching digests of normalized text, using only built-in Spark functions.

Normalization removes differences in case, punctuation, whitespace, list markers, copyright lines and equivalent
spellings, loosely following the SPDX matching guidelines. The digest of the normalized text is then joined to the
digests of known licenses. Changing a word changes the digest, so a modified license never matches the original.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    when,
)

from playframe.llm.license_texts import list_known_digests, list_known_text_variants
from playframe.llm.tables import document_key, text_or_empty
from playframe.operators.columns import rename_project
from playframe.operators.skew import lookup_join

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted")

# Maps spelling variants to their canonical form. Variants that differ only in hyphens or spaces need no entry.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "https:": "http:",
    "licenc": "licens",
    "organisation": "organization",
    "programme": "program",
    "whilst": "while",
}

_NON_ALNUM_PATTERN = r"[^\p{L}\p{N}\n]"
# Matches a copyright statement up to the end of the line, "all rights reserved" or a license grant, whichever is first.
_COPYRIGHT_PATTERN = (
    rf"{_NON_ALNUM_PATTERN}{{0,16}}?(?:copyright *(?:\(c\)|©|\d{{4}}|[<\[{{])|\(c\) *\d{{4}}|©)"
    r"[^\n]*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|$)"
)
_LIST_MARKER_PATTERN = rf"{_NON_ALNUM_PATTERN}*+(?:\d{{1,2}}|[a-h])[.)](?= )"
_VERSION_WORD_PATTERN = r"v(?:ersion)?(?=[^\p{L}\p{N}]*+\d)"


def normalize_license_text(text: Column) -> Column:
    """Normalize text to lowercase canonical spelling, keeping only letters, digits and line breaks."""
    text = regexp_replace(
        lower(text), rf"(?md)^(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(
        text, rf"{_VERSION_WORD_PATTERN}|\.0(?!\d)|{_NON_ALNUM_PATTERN}++", ""
    )


def _compute_digest(normalized_text: Column) -> Column:
    return sha2(replace(normalized_text, lit("\n"), lit("")), 256)


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog (`license`, `category`, `text`) of the standard texts, headers and notices of common licenses."""
    return spark.createDataFrame(
        pa.table(
            list(zip(*list_known_text_variants())),
            names=["license", "category", "text"],
        )
    )


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from `<category>/<license>.txt` files in `directory`, such as the SPDX License List texts."""
    path = col("_metadata.file_path")
    return rename_project(
        spark.read.text(f"{directory}/*/*.txt", wholetext=True),
        license=regexp_extract(path, r"([^/]+)\.txt$", 1),
        category=split_part(path, lit("/"), lit(-2)),
        text="value",
    )


def compute_catalog_digests(catalog: DataFrame) -> DataFrame:
    """Return one `license` and `category` per `digest`, keeping the alphabetically first entry among duplicates."""
    digests_df = rename_project(
        catalog,
        "license",
        "category",
        digest=_compute_digest(normalize_license_text(text_or_empty())),
    )
    deduplicated_df = digests_df.groupBy("digest").agg(
        F.min(struct("license", "category")).alias("known")
    )
    return deduplicated_df.filter(col("digest") != _compute_digest(lit(""))).select(
        "digest", "known.*"
    )


def build_default_digests(spark: SparkSession) -> DataFrame:
    """Return the default catalog's digests together with the precomputed digests of long license texts."""
    full_text_digests = pa.table(
        list(zip(*list_known_digests())), names=["digest", "license", "category"]
    )
    return compute_catalog_digests(build_default_catalog(spark)).unionByName(
        spark.createDataFrame(full_text_digests)
    )


def _compute_passage_digests(documents: DataFrame) -> DataFrame:
    """Compute digests of each full text and, to detect embedded notices, of each of its paragraphs and lines."""
    normalized_df = documents.select(
        document_key(), normalize_license_text(text_or_empty()).alias("lines")
    )
    paragraphs = when(col("lines").contains("\n\n"), split("lines", "\n\n")).otherwise(
        array()
    )
    passages = concat(array("lines"), paragraphs, split("lines", "\n"))
    exploded_df = normalized_df.select(
        "document", posexplode_outer(passages).alias("number", "passage")
    )
    return rename_project(
        exploded_df,
        "document",
        is_entire=col("number") == 0,
        digest=_compute_digest(col("passage")),
    )


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's `doc_id`, full-text `digest`, sorted `licenses`, `category` and match `scope`.

    If the full text matches a known license, only that match is reported and `scope` is `text`. Otherwise paragraph
    and line matches are reported and `scope` is `passage`. `category` is the most restrictive among the matches.
    With no match, as for a null or empty text, `licenses` is empty and `category` and `scope` are null.

    Rows are deduplicated on `doc_id` (nullable) and text. Other columns are ignored, and empty input gives empty
    output. If given, `catalog` replaces all default licenses and must have the schema of `build_default_catalog`.
    """
    known_digests_df = (
        build_default_digests(documents.sparkSession)
        if catalog is None
        else compute_catalog_digests(catalog)
    )
    joined_df = lookup_join(
        _compute_passage_digests(documents),
        known_digests_df,
        ["digest"],
        "left",
        spread_by=["document"],
    )
    category_rank = array_position(lit(list(CATEGORIES)), col("category"))
    license_match = when(
        col("license").isNotNull(), struct(category_rank, "category", "license")
    )
    matches_df = (
        joined_df.filter(col("is_entire") | col("license").isNotNull())
        .groupBy("document")
        .agg(
            F.max(when(col("is_entire"), col("digest"))).alias("digest"),
            collect_set(when(col("is_entire"), license_match)).alias("entire"),
            collect_set(license_match).alias("all"),
        )
    )
    reported_matches = when(size("entire") > 0, col("entire")).otherwise(col("all"))
    return rename_project(
        matches_df,
        "document.doc_id",
        "digest",
        licenses=sort_array(array_distinct(reported_matches["license"])),
        category=array_max(reported_matches)["category"],
        scope=when(size("entire") > 0, "text").when(size("all") > 0, "passage"),
    )
