"""End-to-end corpus pipeline tests, running each stage on the previous stage's output."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.gyms import records
from tests.llm.corpora import make_document, make_dataframe, tokenize_words
from turnstile.sources.scratch import materialize


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def planted(sample_dir, sample_rows):
    """Build synthetic test cases from a clean document; one is deliberately garbled."""
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    english_texts = (
        row["text"]
        for row in sample_rows
        if row["doc_id"] in clean_ids and row["lang"] == "en"
    )
    words = next(text for text in english_texts if len(text) > 2000).split()[:300][::-1]
    texts = {
        "clean": " ".join(words),
        "copy": " ".join(words),
        "near copy": " ".join([*words, "the"]),
        "garbled": " ".join(f"{word}#{n}~" for n, word in enumerate(words)),
        "toxic": " ".join(words[::2] + ["idiot", "moron", "stupid", "loser"]),
    }
    return {
        name: make_document(doc_id, text)
        for doc_id, (name, text) in enumerate(texts.items(), 10**6)
    }


@pytest.fixture(scope="module")
def after(spark, sample_dir, sample_rows, planted, odd_rows):
    """Run the pipeline on sample, synthetic and edge-case rows and return the output by stage."""
    docs_df = make_dataframe(spark, [*sample_rows, *planted.values(), *odd_rows])
    stage_outputs = {}
    docs_df = materialize(docs_df)
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, sample_dir))
        assert result_df.dtypes == docs_df.dtypes or name == "packing"
        docs_df, stage_outputs[name] = result_df, records(result_df)
    return stage_outputs


def test_each_filter_drops_only_targeted_documents(after, planted):
    def get_retained_cases(stage):
        doc_ids = {row["doc_id"] for row in after[stage]}
        return {name for name, row in planted.items() if row["doc_id"] in doc_ids}

    assert get_retained_cases("quality") == {"clean", "copy", "near copy", "toxic"}
    assert get_retained_cases("toxicity") == {"clean", "copy", "near copy"}
    assert get_retained_cases("near_duplicates") == {"clean"}


def test_mixing_upsamples_by_50_percent_and_packing_keeps_all_documents(after):
    deduped_word_count, mixed_word_count = (
        sum(len(tokenize_words(row["text"])) for row in after[stage])
        for stage in ("near_duplicates", "mixing")
    )
    assert mixed_word_count == pytest.approx(1.5 * deduped_word_count, abs=15)
    assert all(row["n_chars"] == len(row["text"]) for row in after["mixing"])
    assert sum(row["starts"].count(0) for row in after["packing"]) == len(
        after["mixing"]
    )


def test_empty_tables_produce_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
