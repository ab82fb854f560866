"""Tests for text normalization, term matching and lexicon learning.

The insults and their obfuscated spellings are synthetic test data.
"""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.gyms import assert_same_rows, records
from tests.llm.corpora import make_document, make_dataframe, generate_text
from turnstile.llm import queries
from turnstile.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)

LEXICON = Lexicon(
    {"loser": 1.0, "trash": 0.5, "idiot*": 0.8, "shut up": 0.3},
    ["trash can", "idiot proof"],
)


@pytest.mark.parametrize(
    "text, weights",
    [
        ("LOSER!!! l0s3r, 1oser; lо\u0455еr lo\u200bser ｌｏｓｅｒ lösér", [1.0] * 7),
        ("tra$h tr@sh trash$$$ id!ots IDIOTIC", [0.5, 0.5, 0.5, 0.8, 0.8]),
        ("shut \n up", [0.3]),
        ("closer losers trashy shut upstairs", []),
        ("an idiot-proof trash can, you trash", [0.5]),
        (None, []),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_exceptions(text, weights):
    assert list(LexiconMatcher(LEXICON).match(text)[1].values()) == weights


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(["a", "ab", "abc", "b", "c"]), max_size=12))
def test_automaton_matches_brute_force_search(words):
    lexicon = Lexicon(
        {"a": 0.2, "ab*": 0.4, "abc": 0.3, "b c": 0.9, "c": 0.1}, ["c a", "ab b c"]
    )
    exception_spans = [
        range(start, start + len(phrase.split()))
        for phrase in lexicon.exceptions
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    expected = {}
    for term, weight in lexicon.weights.items():
        for start in range(len(words)):
            end = start + len(term.split())
            ngram = " ".join(words[start:end])
            is_match = (
                ngram.startswith(term[:-1]) if term.endswith("*") else ngram == term
            )
            if is_match and not any(
                start in span and end - 1 in span for span in exception_spans
            ):
                expected[start] = max(weight, expected.get(start, 0))
    assert LexiconMatcher(lexicon).match(" ".join(words))[1] == expected


def test_scores_and_filters_edge_case_rows(spark, odd_docs, odd_rows):
    lexicon = Lexicon({"again": 1.0, "w2": 0.01})
    actual = records(score_toxicity(odd_docs, lexicon))
    assert len(actual) == len(odd_rows)
    for row in actual:
        words = (row["text"] or "").lower().split()
        density = (words.count("again") + 0.01 * words.count("w2")) / (len(words) + 200)
        assert row["score"] == pytest.approx(density**2 / (density**2 + 0.007**2))
    clean_rows = [
        row for row in records(odd_docs) if "again" not in (row["text"] or "")
    ]
    assert_same_rows(drop_toxic(odd_docs, lexicon), clean_rows)


def test_term_at_end_of_long_text_yields_low_nonzero_score(spark):
    docs_df = make_dataframe(
        spark,
        [
            make_document(1, "fine " * 200_000 + "loser"),
            make_document(2, "loser, loser"),
        ],
    )
    long_score, short_score = (
        row.score
        for row in score_toxicity(docs_df, LEXICON).orderBy("doc_id").collect()
    )
    assert 0 < long_score < 0.01 and short_score > 0.5


def test_learns_terms_stems_and_exceptions_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 80) + " bystander grub"
    toxic_texts = [
        f"{generate_text(rng, 40)} grub {generate_text(rng, 9)} snark{'abcdefgh'[n % 8]}"
        for n in range(40)
    ]
    clean_texts = [generate_text(rng, 50) + " grub screw" * (n < 4) for n in range(200)]
    texts = [*toxic_texts, *[duplicate_text] * 30, *clean_texts, None]
    docs_df = make_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    labels = [(n, int(n < 70)) for n in range(len(texts))] + [
        (0, 0),
        (75, None),
        (None, 1),
    ]
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert {"grub", "snark*"} <= lexicon.weights.keys()
    assert all(term.startswith(("grub", "snark")) for term in lexicon.weights)
    assert "grub screw" in lexicon.exceptions


def test_empty_input_produces_empty_lexicon(spark, no_docs):
    lexicon = learn_lexicon(
        no_docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert lexicon == Lexicon({})
    assert score_toxicity(no_docs, lexicon).count() == 0
    assert (
        score_toxicity(make_dataframe(spark, [make_document(1, "loser")]), lexicon)
        .first()
        .score
        == 0
    )


def test_held_out_accuracy(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = [(row.toxic, row.predicted) for row in scores_df.collect()]
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))
