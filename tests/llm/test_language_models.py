"""Tests that Katz and Kneser-Ney scores match dict-based implementations of the textbook formulas."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from statistics import median_low

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.gyms import records
from tests.llm.corpora import (
    make_document,
    make_dataframe,
    generate_text,
    tokenize_words,
)
from turnstile.llm import ngrams, queries
from turnstile.llm.katz import good_turing_discounts, score_katz, train_katz
from turnstile.llm.quality import (
    classify_quality,
    held_out_perplexities,
    modified_discounts,
    perplexities,
    train_kneser_ney,
    trusted_texts,
)

START, END, UNKNOWN = " start", " end", " unknown"


class NgramCounts:
    """Next-token counts for each context, and discounts for each n-gram order."""

    def __init__(self, texts, order, discounts, continuations):
        self.order = order
        self.after = defaultdict(Counter)
        self.taken = {}
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_of_counts, lower_order_counts = (
                Counter(ngram_counts.values()),
                Counter(),
            )
            self.taken[n] = discounts([count_of_counts[count] for count in range(16)])
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += 1 if continuations else count
            ngram_counts = lower_order_counts

    def grams(self, text):
        tokens = [START] * (self.order - 1) + tokenize_words(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    @cache
    def kept(self, context):
        discounts = self.taken[len(context) + 1]
        return {
            token: count - discounts[min(count, len(discounts) - 1)]
            for token, count in self.after[context].items()
        }

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


class ReferenceKatz(NgramCounts):
    def __init__(self, texts, order):
        super().__init__(texts, order, good_turing_discounts, continuations=False)

    @cache
    def probability(self, context, token):
        discounted_counts = self.kept(context)
        total = self.after[context].total()
        total += sum(discounted_counts.values()) == total
        if token in discounted_counts:
            return discounted_counts[token] / total
        leftover_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return leftover_mass
        backoff_weight = leftover_mass / (
            1
            - sum(
                self.probability(context[1:], seen_token)
                for seen_token in discounted_counts
            )
        )
        return backoff_weight * self.probability(context[1:], token)


class ReferenceKneserNey(NgramCounts):
    def __init__(self, texts, order):
        super().__init__(texts, order, modified_discounts, continuations=True)

    @cache
    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.after[()]) + 1)
        )
        discounted_counts = self.kept(context)
        total = self.after[context].total()
        if not total:
            return lower_order_prob
        return (
            discounted_counts.get(token, 0) / total
            + (1 - sum(discounted_counts.values()) / total) * lower_order_prob
        )


def get_training_texts(rows):
    return [row["text"] for row in rows if row["lang"] == "en"]


def test_discounts_match_published_formulas():
    count_of_counts = [0, 1000, 300, 150, 90, 60, 40]
    correction = 6 * 40 / 1000
    ratios = [
        ((r + 1) * count_of_counts[r + 1] / count_of_counts[r] / r - correction)
        / (1 - correction)
        for r in range(1, 6)
    ]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts == pytest.approx(
        [0, *(r * (1 - d) for r, d in enumerate(ratios, 1)), 0]
    )
    assert sum(
        n * discount for n, discount in zip(count_of_counts, discounts)
    ) == pytest.approx(count_of_counts[1])
    assert modified_discounts(count_of_counts) == pytest.approx([0, 0.625, 1.0625, 1.5])
    assert good_turing_discounts([0] * 7) == [0] * 7
    assert modified_discounts([0] * 7) == [0, 0.5, 1, 1.5]


@pytest.mark.parametrize("kind", [ReferenceKatz, ReferenceKneserNey])
def test_probabilities_sum_to_one_per_context(kind, odd_rows):
    model = kind(get_training_texts(odd_rows), 3)
    tokens = [*model.after[()], UNKNOWN]
    for context in [
        *list(model.after)[::20],
        ("again", "again"),
        (UNKNOWN, "w1"),
        (START, START),
    ]:
        assert sum(
            model.probability(context, token) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3])
def test_reloaded_katz_model_matches_reference(
    cluster, odd_docs, odd_rows, tmp_path, order
):
    reference = ReferenceKatz(get_training_texts(odd_rows), order)
    with train_katz(odd_docs.filter("lang = 'en'"), order) as model:
        model.save(str(tmp_path))
    with ngrams.NgramTables.load(cluster, str(tmp_path)) as model:
        actual = records(score_katz(odd_docs.withColumn("whole", F.col("text")), model))
    assert Counter(row["whole"] for row in actual) == Counter(
        row["text"] for row in odd_rows
    )
    for row in actual:
        assert row["score"] == pytest.approx(reference.score(row["whole"]), rel=1e-4)
        assert (row["n_tokens"], row["a.b"]) == (
            len(tokenize_words(row["whole"])) + 1,
            "extra",
        )


def test_quality_uses_per_language_perplexity_threshold(
    odd_docs, odd_rows, monkeypatch
):
    """The model is small enough to be resharded, and the corpus is scored in two passes."""
    monkeypatch.setattr(ngrams, "_WORDS_PER_PASS", 3000)
    training_texts = [
        text for text in get_training_texts(odd_rows) if text and len(text) < 300
    ]
    reference = ReferenceKneserNey(training_texts, 3)
    training_docs = odd_docs.filter("lang = 'en' AND length(text) BETWEEN 1 AND 299")
    with train_kneser_ney(training_docs) as model:
        actual = records(
            classify_quality(odd_docs.withColumn("whole", F.col("text")), model, 0.7)
        )
    assert len(actual) == len(odd_rows)
    for row in actual:
        perplexity = 10 ** (-reference.score(row["whole"]) / row["n_tokens"])
        assert row["perplexity"] == pytest.approx(perplexity, rel=1e-3)
        lang_rows = (other for other in actual if other["lang"] == row["lang"])
        lang_perplexities = sorted(
            {other["whole"] or "": other["perplexity"] for other in lang_rows}.values()
        )
        quantile = lang_perplexities[math.ceil(0.7 * len(lang_perplexities)) - 1]
        assert quantile <= row["threshold"] < 1.003 * quantile
        assert row["keep"] == (row["perplexity"] <= row["threshold"])


def test_ngram_lookups_in_one_pass_are_split_across_joins(spark, monkeypatch):
    """All keys of a join are on disk at once. Nearly every bigram and trigram here is unique."""
    rng = random.Random(5)
    original_join = ngrams.join_table
    key_counts = []
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(1000)) for _ in range(6)]
    docs = make_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    ).coalesce(1)

    def join_spy(blocks, table, get_join_keys, *args):
        def count_keys(_, contents):
            sizes = (
                len({key.tobytes() for key in keys})
                for _, keys in get_join_keys(contents)
            )
            yield {"keys": [sum(sizes)]}

        counts = blocks.apply(count_keys, schema=StructType.fromDDL("keys long"))
        key_counts.append(counts.agg(F.sum("keys")).first()[0])
        return original_join(blocks, table, get_join_keys, *args)

    with train_kneser_ney(docs.filter("doc_id < 3")) as model:
        monkeypatch.setattr(ngrams, "join_table", join_spy)
        actual = {
            row["doc_id"]: row["score"] for row in records(perplexities(docs, model))
        }
    reference = ReferenceKneserNey(texts[:3], 3)
    assert actual == pytest.approx(
        dict(enumerate(map(reference.score, texts))), rel=1e-3
    )
    assert 6000 <= max(key_counts) < 1.2 * 6000


def test_tolerance_keeps_all_documents_in_clean_language(spark):
    """The low-quality documents are synthetic, deliberately garbled text."""
    rng = random.Random(2)
    training_docs = make_dataframe(
        spark, [make_document(n, generate_text(rng, 200, 30)) for n in range(40)]
    )
    rows = [
        make_document(n, generate_text(rng, 80, 30), ["en", None][n % 2])
        for n in range(60)
    ]
    rows += [make_document(n, f"x{n} #~ " * 40) for n in (-1, -2)]
    with train_kneser_ney(training_docs) as model:
        actual = records(
            classify_quality(make_dataframe(spark, rows), model, tolerance=4)
        )
        with pytest.raises(ValueError):
            classify_quality(training_docs, model, tolerance=0.5)
    assert {row["doc_id"] for row in actual if not row["keep"]} == {-1, -2}
    for row in actual:
        median = median_low(
            other["perplexity"] for other in actual if other["lang"] == row["lang"]
        )
        assert 4 * median <= row["threshold"] < 4.02 * median


def test_rejects_low_quality_documents_regardless_of_proportion(spark, tmp_path):
    """The low-quality documents are synthetic, deliberately garbled text. Only English has labels."""
    rng = random.Random(3)
    rows = [
        make_document(n, generate_text(rng, 80, 30), "en" if n < 100 else "fr")
        for n in range(130)
    ]
    rows += [make_document(n, f"x{n} #~ " * 40) for n in range(1000, 1300)]
    rows += [make_document(n, f"x{n % 10} #~ " * 40, "fr") for n in range(2000, 2200)]
    make_dataframe(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame(
        [(n, 1) for n in range(80)], "doc_id long, quality int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    actual = records(queries.quality_verdicts(spark, str(tmp_path)))
    assert len(actual) == len(rows)
    assert {row["doc_id"] for row in actual if row["keep"]} == set(range(130))


def test_keeps_unseen_clean_texts_when_corpus_is_mostly_training_data(spark, tmp_path):
    rng = random.Random(4)
    rows = [make_document(n, generate_text(rng, 80, 5000)) for n in range(200)]
    make_dataframe(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame(
        [(n, 1) for n in range(140)], "doc_id long, quality int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    actual = records(queries.quality_verdicts(spark, str(tmp_path)))
    assert sum(row["keep"] for row in actual) >= 0.9 * len(rows)


def test_empty_tables(spark, no_docs):
    docs = make_dataframe(
        spark, [make_document(1, "some words"), make_document(2, None)]
    )
    with train_katz(no_docs) as model:
        assert [
            (row["score"], row["n_known"]) for row in records(score_katz(docs, model))
        ] == [(0, 0)] * 2
        assert score_katz(no_docs, model).count() == 0
    with train_kneser_ney(no_docs) as model:
        assert [row["keep"] for row in records(classify_quality(docs, model))] == [
            True,
            True,
        ]


def test_trusted_texts_excludes_conflicting_labels_and_caps_sample_size(spark):
    docs = make_dataframe(
        spark, [make_document(n, f"text {min(n, 5)}") for n in range(7)]
    )
    label_rows = [
        (0, 1),
        (0, 0),
        (1, None),
        (2, 0),
        (3, 1),
        (3, None),
        (5, 1),
        (6, 1),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    assert sorted(row.text for row in trusted_texts(docs, labels).collect()) == [
        "text 3",
        "text 5",
    ]
    assert trusted_texts(docs, labels, max_examples=1).count() <= 1


def test_all_trusted_texts_are_used_for_training_and_calibration(spark):
    docs = spark.range(24_000).selectExpr(
        "id AS doc_id", "'en' AS lang", "'text ' || id AS text"
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 12 != 0) AS quality")
    assert trusted_texts(docs, labels).count() == 22_000
    string_id_dfs = (
        df.withColumn("doc_id", F.expr("'doc ' || doc_id")) for df in (docs, labels)
    )
    assert trusted_texts(*string_id_dfs).count() == 22_000
    held_out = docs.filter("doc_id % 12 != 0 AND pmod(hash(text), 4) = 0")
    assert held_out_perplexities(docs, labels).count() == held_out.count()


def test_sample_scores_match_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"] for row in docs}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKatz(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    unigram_counts = reference.after[()]
    total = reference.after[()].total()
    actual = records(queries.language_model_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    for row in actual:
        token_counts = [
            unigram_counts[token]
            for token in [*tokenize_words(texts[row["doc_id"]]), END]
        ]
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(unigram_counts) + 1)))
            for c in token_counts
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-9)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(c > 0 for c in token_counts),
        )
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            total,
        )
    for row in actual[:20]:
        assert row["score"] == pytest.approx(
            reference.score(texts[row["doc_id"]]), rel=1e-4
        )
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )


def test_predicts_held_out_quality_labels(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    with train_kneser_ney(
        trusted_texts(docs, labels.filter("doc_id % 2 = 0"))
    ) as model:
        predictions = classify_quality(docs, model).join(
            labels.filter("doc_id % 2 = 1"), "doc_id"
        )
    keep_rates = dict(
        predictions.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.4
