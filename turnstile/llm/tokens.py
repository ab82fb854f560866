"""Tokenize documents and split their token ids into pieces."""

import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from turnstile.llm.arrays import concat_ranges
from turnstile.llm.frames import (
    pack_row,
    packed_row_schema,
    repartition_small_input,
    unpack_row,
)
from turnstile.llm.words import split_batches

# The dtype of token ids stored in binary columns.
TOKEN_DTYPE = np.dtype("<u4")

# A task's encoding cache is cleared once it exceeds this many strings.
_REMEMBERED = 500_000

# Number of strings passed to the tokenizer per call.
_ENCODE_BATCH_SIZE = 256

# Latin-1 letters, and ASCII punctuation that cannot start a contraction or a special token.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<")


class Encoder:
    """Encodes texts to the same ids as the wrapped tokenizer, without adding special tokens.

    A tokenizer that lowercases, drops whitespace and uses an end-of-word suffix maps a run of
    letters (a *stem*) to the same ids regardless of position, case or trailing punctuation. Stems
    are then encoded by the model alone and word remainders by the full tokenizer; both are cached.
    If this gives different ids for any probe string, the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._directly = partial(_encode_texts, self._tokenizer)
        self._remembers = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._stems = _EncodingCache(_stem_encoder(self._tokenizer, suffix))
            self._rests = _EncodingCache(self._directly)
            added_tokens = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            probes = [
                " Two  words,\tit's\r\n42\x0b\x0cmore ",
                _LETTERS + _PUNCTUATION,
                *added_tokens,
            ]
            probes = pa.array(
                probes + [f"A{tail}" for tail in [*_PUNCTUATION, *added_tokens]]
            )
            self._remembers = self._by_word(probes).equals(self._directly(probes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text (0 for null texts)."""
        ids = (self._by_word if self._remembers else self._directly)(
            texts.fill_null("")
        )
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy())

    def _by_word(self, texts: pa.Array) -> pa.LargeListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        unique_words = words.dictionary
        tails = pc.utf8_ltrim(unique_words, _LETTERS)
        is_splittable = pc.equal(pc.ascii_ltrim(tails, _PUNCTUATION), "")
        stems = pc.utf8_lower(
            pc.if_else(is_splittable, pc.ascii_rtrim(unique_words, _PUNCTUATION), "")
        )
        remainders = pc.if_else(is_splittable, tails, unique_words)
        part_ids = pa.concat_arrays([self._stems(stems), self._rests(remainders)])
        interleaved = part_ids.take(np.arange(len(part_ids)).reshape(2, -1).T.ravel())
        ids_by_word = _concat_lists(interleaved, np.arange(0, len(part_ids) + 1, 2))
        return _concat_lists(ids_by_word.take(words.indices), word_lists.offsets)


class _EncodingCache:
    """Caches token ids by string, calling ``encode`` only for cache misses."""

    def __init__(self, encode: Callable[[pa.Array], pa.LargeListArray]):
        self._encode = encode
        self._forget()

    def __call__(self, strings: pa.Array) -> pa.LargeListArray:
        if len(self._strings) > _REMEMBERED:
            self._forget()
        num_cached = len(self._strings)
        combined = pa.concat_arrays([self._strings, strings.cast(pa.large_string())])
        dict_encoded = combined.dictionary_encode()
        self._strings = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(self._strings[num_cached:])]
        )
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _forget(self) -> None:
        self._strings = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.large_list(pa.uint32()))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    batches = batched(texts.to_pylist(), _ENCODE_BATCH_SIZE)
    ids = (
        enc.ids
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, False, False)
    )
    return pa.array(
        [np.array(text_ids, TOKEN_DTYPE) for text_ids in ids],
        pa.large_list(pa.uint32()),
    )


def _stem_encoder(
    tokenizer: Tokenizer, suffix: str
) -> Callable[[pa.Array], pa.LargeListArray]:
    """Return a function that encodes space-joined stems and splits the ids after end-of-word tokens."""
    stem_tokenizer = Tokenizer(tokenizer.model)
    stem_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.CharDelimiterSplit(" "),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    word_end_ids = np.array(
        [
            idx
            for token, idx in stem_tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
    )

    def encode(stems: pa.Array) -> pa.LargeListArray:
        lines = map(
            " ".join, batched(stems.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE)
        )
        id_lists = (
            stem_tokenizer.encode_batch_fast([line], False, False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE)
        offsets = np.flatnonzero(np.append(True, np.isin(ids, word_end_ids)))
        return pa.LargeListArray.from_arrays(offsets, ids)

    return encode


def _concat_lists(
    lists: pa.LargeListArray, offsets: np.ndarray | pa.Array
) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, and return one row per piece.

    Every piece except a document's last has ``max_length`` tokens. Each row holds the piece's
    ``start`` offset in the document, its ``length``, the document's token count ``doc_tokens``, and
    the ``ids`` as little-endian uint32 values. A null or empty text yields only ``end_id``, and
    duplicate rows are tokenized independently. ``tokenizer_file`` is a ``tokenizers`` JSON file
    that only needs to exist on the driver.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts = repartition_small_input(docs.select(pack_row(docs, "text"), "text"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, 2 << 20):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            num_pieces = -(-counts // max_length)
            doc_idx = np.repeat(np.arange(len(counts)), num_pieces)
            start = concat_ranges(0, num_pieces) * max_length
            length = np.minimum(counts[doc_idx] - start, max_length)
            yield pa.record_batch(
                {
                    "row": batch["row"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": counts[doc_idx],
                    "ids": ids_to_binary(ids, length),
                }
            )
            # Otherwise Arrow's memory pool retains freed buffers for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    schema = packed_row_schema(
        texts, "start long, length long, doc_tokens long, ids binary"
    )
    return unpack_row(texts.mapInArrow(tokenize_batches, schema))


def ids_to_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``ids`` with the given ``lengths`` into a binary array."""
    offsets = pa.array(
        np.append(0, np.cumsum(lengths)) * TOKEN_DTYPE.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
