"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Models
are trained on the labelled documents in that directory. Every stage except the last preserves its
input columns, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.frames import read_table, releasing_shuffles
from turnstile.llm.jaccard import drop_near_duplicates
from turnstile.llm.mixing import assign_cyclic_weights, build_mixed_documents
from turnstile.llm.packing import Packing, pack_sequences
from turnstile.llm.quality import (
    held_out_perplexities,
    drop_low_quality,
    train_kneser_ney,
    trusted_texts,
)
from turnstile.llm.queries import (
    MIXTURE,
    QUALITY_TOLERANCE,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    default_tokenizer,
)
from turnstile.llm.tokens import tokenize_into_pieces
from turnstile.llm.toxicity import drop_toxic, learn_lexicon
from turnstile.sources.scratch import scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity for their language under a model of trusted text.

    Null text is scored as empty text, and a null language forms its own group. Ties and duplicate
    rows are kept or dropped together.
    """
    clean_perplexities = held_out_perplexities(
        *_read_documents_and_labels(spark, sf_dir)
    )
    with train_kneser_ney(
        trusted_texts(*_read_documents_and_labels(spark, sf_dir))
    ) as model:
        return drop_low_quality(
            docs, model, tolerance=QUALITY_TOLERANCE, clean=clean_perplexities
        )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents based only on each row's text. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        learn_lexicon(*_read_documents_and_labels(spark, sf_dir)),
        TOXICITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group of exact or near duplicates.

    Texts with no words never match other documents. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source, including null, meets its target.

    ``n_chars`` is recomputed. Documents with no words add nothing to a target and are dropped.
    """
    mixed = build_mixed_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIXTURE
    )
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates. Null text yields only the end token."""
    pieces = tokenize_into_pieces(docs.select("doc_id", "text"), default_tokenizer())
    return pack_sequences(pieces, Packing(documents=docs.count()))


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences.

    Each stage's output is written to the shared scratch folder and read back. The previous stage's
    output is then deleted, which limits scratch usage to one stage at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = scratch_folder(spark)
        with scratch_scope(), releasing_shuffles(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs


def _read_documents_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
