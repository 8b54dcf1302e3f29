"""Test hyperdimensional language profiles against their definition and on synthetic languages."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from playframe.llm.language_id import (
    LanguageProfiles,
    bind_trigrams,
    bundle_profiles,
    filter_known_languages,
    extract_trigrams,
)
from tests.llm.corpus import documents, generate_random_text, with_conflicting_columns

ALPHABETS = {"aa": "abcdefg", "bb": "bcdefgh", "el": "αβγδε", "zh": "漢字語文言"}


def encode_trigram(trigram: str) -> int:
    return ord(trigram[0]) << 42 | ord(trigram[1]) << 21 | ord(trigram[2])


def vector(trigram: str) -> np.ndarray:
    return 1 - 2.0 * np.unpackbits(
        bind_trigrams(np.array([encode_trigram(trigram)]), 2_048)
    )


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    rows = [
        (n, generate_random_text(n, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [
        (None, generate_random_text(0, 60, "uvw"), None),
        (1, None, "cc"),
        (2, "123", "dd"),
        rows[0],
    ]
    return LanguageProfiles.learn(with_conflicting_columns(documents(spark, rows)))


def test_trigrams_do_not_cross_text_boundaries():
    keys, text_indices = extract_trigrams(pa.array(["Ab, 1 É", None, "", "?!", "x"]))
    assert keys.tolist() == [
        encode_trigram(trigram) for trigram in (" ab", "ab ", "b é", " é ", " x ")
    ]
    assert text_indices.tolist() == [0, 0, 0, 0, 4]


def test_binding_is_order_sensitive_and_invertible():
    assert abs(vector("abc") @ vector("acb")) / 2_048 < 0.1
    assert (vector("abc") * vector("abd") == vector("xyc") * vector("xyd")).all()


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = [
        generate_random_text(1, 2_000, "abcdefghijklm"),
        generate_random_text(2, 5),
    ]
    keys, text_indices = extract_trigrams(pa.array(texts))
    for profile, padded in zip(
        bundle_profiles(keys, None, text_indices, 2, 2_048),
        (f" {text} " for text in texts),
    ):
        counts = Counter(padded[i : i + 3] for i in range(len(padded) - 2))
        assert (
            profile
            == sum(
                round(4 * math.sqrt(count)) * vector(trigram)
                for trigram, count in counts.items()
            )
        ).all()


def test_predicts_language_of_unseen_texts(spark, profiles):
    rows = [
        (n, generate_random_text(n, 25, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(100, 130)
    ]
    rows += [(0, text, "und") for text in (None, "", " 12 !? 😀")]
    rows += [
        (
            1,
            f"{generate_random_text(0, 300, ALPHABETS['aa'])} {generate_random_text(1, 200_000, ALPHABETS['el'])}",
            "el",
        )
    ]
    predictions = (
        documents(spark, rows).select("lang", profiles.predict(col("text"))).collect()
    )
    assert profiles.languages == tuple(ALPHABETS)
    for lang, (predicted, score) in predictions:
        assert predicted == lang and (score == 0 if lang == "und" else 0.3 < score <= 1)


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    input_df = documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    for training_df, expected in (
        (input_df, ("aa", pytest.approx(1))),
        (input_df.limit(0), ("und", 0)),
    ):
        assert (
            tuple(
                input_df.select(
                    LanguageProfiles.learn(training_df).predict(col("text"))
                ).first()[0]
            )
            == expected
        )


def test_filters_out_texts_in_unknown_languages(spark, profiles):
    texts = [
        generate_random_text(1, 9, "abcdefg"),
        generate_random_text(1, 99, "жзиклм"),
        "42",
        None,
    ]
    input_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    assert filter_known_languages(input_df, profiles).collect() == input_df.take(1)


def test_keeps_short_texts_and_large_alphabet_languages_despite_low_scores(spark):
    alphabets = {
        "aa": "abcdefghijklmnopqrstuvwxyz",
        "zh": "".join(map(chr, range(0x4E00, 0x4E00 + 300))),
    }
    lengths = [1, 2, 5, 20] * 5 + [3_000]
    rows = [
        (n, generate_random_text(n, num_words, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for n, num_words in enumerate(lengths)
    ]
    unknown_text = generate_random_text(1, 2_000, "абвгдежзиклмнопрстуф")
    input_df = documents(spark, [*rows, (98, unknown_text, None), (99, "42", None)])
    model = LanguageProfiles.learn(input_df)
    assert input_df.filter(model.predict(col("text"))["score"] < 0.1).count() > 20
    assert [
        row[:3] for row in filter_known_languages(input_df, model).collect()
    ] == rows
