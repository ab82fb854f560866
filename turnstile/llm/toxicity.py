"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text.

Normalization handles common obfuscations: case, accents, homoglyphs from other scripts, invisible
characters, and digits or symbols substituted for letters. A lexicon can be written by hand or
learned from labelled documents.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.arrays import start_offsets
from turnstile.llm.frames import (
    pack_row,
    sample_labelled_documents,
    materialize_to_scratch,
    repartition_small_input,
    unpack_row,
)
from turnstile.llm.words import shingle_hashes, split_batches, word_hashes
from turnstile.sources.scratch import scratch_scope

# Maps each Latin letter to the lowercase Cyrillic and Greek letters and digits that resemble it.
# "1" can mean "i" or "l", so both letters normalize to "i".
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιıl1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Symbols treated as letters within a word, but as punctuation at the end of one.
_SYMBOLS = {"@": "a", "$": "s", "!": "i"}
_SYMBOL_IN_WORD = re.compile(r"[@$!](?=[@$!]?\w)")

# Lexicon learning limits: candidate stem lengths, maximum word length, and the maximum number of
# hits a single document can contribute to a term.
_STEM_LENGTHS = range(4, 9)
_MAX_WORD_LENGTH = 40
_MAX_HITS_PER_DOCUMENT = 3

# Thresholds for a learned term: the minimum toxic-to-clean frequency ratio, and the minimum
# log-likelihood ratio (p < 0.001).
_MIN_RATIO = 6
_MIN_EVIDENCE = 7


@dataclass(frozen=True)
class Lexicon:
    """Toxic term ``weights``, plus ``exceptions``: phrases within which matches are ignored.

    A term is a word or phrase; a trailing ``*`` makes its last word a prefix match. Terms and
    exceptions are normalized in the same way as the input text.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


class TextNormalizer(dict):
    """Normalizes text and splits it into words. The dict is a lazily built translation table."""

    def words(self, text: str | None) -> list[str]:
        substituted = _SYMBOL_IN_WORD.sub(lambda match: _SYMBOLS[match[0]], text or "")
        return substituted.translate(self).split()

    def __missing__(self, code_point: int) -> str:
        normalized = ""
        for char in unicodedata.normalize("NFKD", chr(code_point)).casefold():
            if char.isalnum() or unicodedata.category(char) == "Mc":
                replacements = (
                    letter for letter, glyphs in _HOMOGLYPHS.items() if char in glyphs
                )
                normalized += next(replacements, char)
            elif unicodedata.category(char) not in ("Mn", "Me", "Cf"):
                normalized += " "
        self[code_point] = normalized
        return normalized


class LexiconMatcher:
    """Matches all terms and exceptions of a lexicon with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *sorted_terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := self._folder.words(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def match(self, text: str | None) -> tuple[list[str], dict[int, float]]:
        """Return the normalized words and the highest matched weight by starting word index."""
        words = self._folder.words(text)
        line = f" {' '.join(words)} "
        matches = self._automaton.iter(line) if len(self._automaton) else ()
        spans = [
            (end + 1 - size, weight is not None, end, weight)
            for end, (size, weight) in matches
        ]
        hits = {}
        exception_end = 0
        word_idx = 0
        prev_start = 0
        for start, is_term, end, weight in sorted(spans):
            word_idx = word_idx + line.count(" ", prev_start, start)
            prev_start = start
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits[word_idx] = max(weight, hits.get(word_idx, 0.0))
        return words, hits


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    midpoint_density: float = 0.007,
    smoothing_words: int = 200,
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed solely from each row's full ``text``.

    Match density is the sum of match weights divided by the word count plus ``smoothing_words``,
    which keeps a single match from dominating a short text. The score increases with the squared
    density and is 0.5 at ``midpoint_density``. Null, empty and unmatched texts score 0.
    """
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(
        (dict(lexicon.weights), lexicon.exceptions)
    )

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(Lexicon(*lexicon_broadcast.value))
        for texts in batches:
            matches = (matcher.match(text.as_py()) for text in texts)
            density = np.array(
                [
                    sum(hits.values()) / max(1, len(words) + smoothing_words)
                    for words, hits in matches
                ]
            )
            yield pa.array(density**2 / (density**2 + midpoint_density**2))

    # Marked nondeterministic so Spark evaluates it once instead of inlining it into a score filter.
    score_udf = F.arrow_udf(score, "double").asNondeterministic()
    return unpack_row(
        repartition_small_input(docs).select(
            pack_row(docs), score_udf("text").alias("score")
        )
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select(pack_row(docs).alias("whole"), "text"), lexicon)
    return scored.filter(F.col("score") < threshold).select("whole.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Learn a lexicon from a deterministic sample of at most ``max_examples`` labelled documents.

    Terms are words and stems that are significantly overrepresented in toxic documents and rare in
    clean ones; the ``max_terms`` most significant are kept. Exceptions are phrases that contain a
    term and occur repeatedly, but only in clean documents. Near-duplicates count as one example. A
    document with multiple ``toxic`` labels takes the highest, and null labels are ignored. The
    lexicon is empty unless there are both toxic and clean examples.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()
    )
    sample = sample_labelled_documents(docs, doc_labels, max_examples).withColumn(
        "family", _min_hash("text")
    )
    row_number = F.row_number().over(
        Window.partitionBy("family", "toxic").orderBy("text")
    )
    deduplicated = (
        sample.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .select("text", "toxic")
    )
    with scratch_scope():
        examples = materialize_to_scratch(deduplicated)
        lexicon = Lexicon(_learn_terms(examples, max_terms))
        return replace(
            lexicon, exceptions=_learn_exceptions(examples, lexicon, max_terms)
        )


def _min_hash(text_col: str) -> Column:
    """Return each text's minimum shingle hash, which most of its near-duplicates share."""

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        min_hashes = []
        for batch in split_batches([pa.record_batch({"text": texts})], 1 << 20):
            hashes, counts = shingle_hashes(*word_hashes(batch["text"]), 5)
            min_hashes.append(np.zeros(len(counts), np.uint64))
            min_hashes[-1][counts > 0] = np.minimum.reduceat(
                hashes, start_offsets(counts)[counts > 0]
            )
        return pa.array(np.concatenate(min_hashes).view(np.int64))

    return F.arrow_udf(compute_min_hashes, "long")(text_col)


def _stems(word: str) -> list[str]:
    return [f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)]


def _count_term_hits(
    examples: DataFrame, lexicon: Lexicon, extract_terms: Callable
) -> DataFrame:
    """Count the hits for each ``term`` in ``toxic`` and ``clean`` examples.

    ``extract_terms`` takes one example's words and lexicon hits and returns the terms to count.
    """
    columns = ["term", "toxic", "clean"]

    def count_terms(batches):
        matcher = LexiconMatcher(lexicon)
        for batch in split_batches(batches, 4 << 20):
            counters = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                counters[toxic].update(extract_terms(*matcher.match(text.as_py())))
            for toxic, counter in enumerate(counters):
                counts = np.fromiter(counter.values(), np.int64)
                terms = pa.array(counter.keys(), pa.string())
                yield pa.record_batch(
                    [terms, counts * toxic, counts * (1 - toxic)], columns
                )

    partial_counts = examples.mapInArrow(
        count_terms, "term string, toxic long, clean long"
    )
    return partial_counts.groupBy("term").sum("toxic", "clean").toDF(*columns)


def _words_and_stems(words: list[str], _: dict[int, float]) -> list[str]:
    hits = {
        word: count
        for word, count in Counter(words).items()
        if len(word) <= _MAX_WORD_LENGTH
    }
    for word, count in list(hits.items()):
        for stem in _stems(word):
            hits[stem] = hits.get(stem, 0) + count
    return [
        term
        for n in range(_MAX_HITS_PER_DOCUMENT)
        for term, count in hits.items()
        if count > n
    ]


def _context_phrases(words: list[str], hits: dict[int, float]) -> set[str]:
    """Return each matched word and its bigrams with the preceding and following words."""
    spans = (
        (idx + start, idx + end)
        for idx in hits
        for start, end in ((0, 1), (-1, 1), (0, 2))
    )
    return {" ".join(words[max(0, start) : end]) for start, end in spans}


def _learn_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    bytes_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    if not (bytes_by_label.get(True) and bytes_by_label.get(False)):
        return {}
    prior = bytes_by_label[True] / (bytes_by_label[True] + bytes_by_label[False])
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * F.log(toxic_rate / prior) + F.zeroifnull(
        clean * F.log((1 - toxic_rate) / (1 - prior))
    )
    ratio = toxic / prior / ((clean + 1) / (1 - prior))
    significant_terms = _count_term_hits(
        examples, Lexicon({}), _words_and_stems
    ).filter(
        (toxic > _MAX_HITS_PER_DOCUMENT)
        & (llr >= _MIN_EVIDENCE)
        & (ratio >= _MIN_RATIO)
    )
    top_terms = significant_terms.orderBy(F.desc(llr), "term").limit(max_terms)
    weighted_terms = top_terms.select("term", toxic, ratio / (ratio + 2)).collect()
    hits = {term: count for term, count, _ in weighted_terms}

    # Drop stems whose hits mostly come from one longer term; they would only add false positives.
    redundant_stems = {
        stem
        for term in hits
        for stem in _stems(term.rstrip("*"))
        if stem != term and stem in hits and hits[term] >= 0.9 * hits[stem]
    }
    return {
        term: weight
        for term, _, weight in weighted_terms
        if term not in redundant_stems
    }


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, limit: int
) -> tuple[str, ...]:
    clean_phrases = _count_term_hits(examples, lexicon, _context_phrases).filter(
        "clean >= 3 AND toxic = 0"
    )
    return tuple(
        row.term for row in clean_phrases.orderBy(F.desc("clean"), "term").take(limit)
    )
