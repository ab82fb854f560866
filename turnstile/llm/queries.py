"""Jobs that run the operators on a directory of tables, with the parameters used for the corpus.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.fingerprints import with_fingerprints
from turnstile.llm.frames import read_table
from turnstile.llm.jaccard import find_near_duplicate_groups
from turnstile.llm.katz import score_katz, train_katz
from turnstile.llm.mixing import Mixture, assign_cyclic_weights, plan_mix
from turnstile.llm.neighbours import build_graph, nearest_neighbours
from turnstile.llm.packing import Packing, place_pieces
from turnstile.llm.quality import (
    classify_quality,
    held_out_perplexities,
    train_kneser_ney,
    trusted_texts,
)
from turnstile.llm.sharding import hilbert_shards
from turnstile.llm.tokens import tokenize_into_pieces
from turnstile.llm.toxicity import learn_lexicon, score_toxicity
from turnstile.llm.urls import Rule, classify_urls

QUALITY_TOLERANCE = 4
TOXICITY_THRESHOLD = 0.3
SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE = Mixture(scale=1.5, max_epochs=2)
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def default_tokenizer() -> str:
    """Return the default tokenizer's path, under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz trigram model trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(1, of=5), "text"
    )
    with train_katz(docs.filter(~F.col("held_out"))) as model:
        scores = score_katz(docs, model)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours for each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    with build_graph(vectors) as index:
        return nearest_neighbours(index, vectors.filter(F.col("vec_id") % 100 == 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a lexicon learned from the training folds' labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _in_fold(2, of=4)
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", is_held_out, "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked according to ``URL_RULES``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size."""
    text_bytes = F.ifnull("text", F.lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return hilbert_shards(doc_metadata, ["lang", "source", "size"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates linked by a Jaccard similarity of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all tokens into 2048-token sequences and list each piece with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = tokenize_into_pieces(docs, tokenizer or default_tokenizer())
    checksum = F.crc32("ids").alias("ids_crc32")
    piece_metadata = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return place_pieces(piece_metadata, Packing(documents=docs.count()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample per document under ``MIXTURE`` and ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIXTURE)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a locality-sensitive fingerprint of every document's text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_fingerprints(docs).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every document as kept or rejected by its perplexity under a model of trusted text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    labels = read_table(spark, data_dir, "labels")
    clean_perplexities = held_out_perplexities(docs, labels)
    with train_kneser_ney(trusted_texts(docs, labels)) as model:
        return classify_quality(
            docs, model, tolerance=QUALITY_TOLERANCE, clean=clean_perplexities
        )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the ``doc_id`` checksum modulo ``of`` equals ``fold``. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")


JOBS = {
    job.__name__: job
    for job in (
        language_model_scores,
        nearest_embeddings,
        toxicity_scores,
        url_verdicts,
        document_shards,
        duplicate_groups,
        packed_pieces,
        source_mix,
        document_fingerprints,
        quality_verdicts,
    )
}
