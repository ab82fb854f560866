"""URL filtering with a bit-parallel wildcard automaton.

All rules are concatenated into one bit vector, with one bit per character, stored as 64-bit words.
The Shift-And algorithm (Baeza-Yates and Gonnet, 1992) then advances every rule at once with one
shift and two masks per URL character; a ``*`` is a self-loop that keeps its state bit set.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.arrays import start_offsets
from turnstile.llm.frames import pack_row, unpack_row

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# A canonical URL is "?." + host + "#" + path. Neither delimiter can occur in a host or path.
_BEGIN, _HOST_END = "?", "#"

# Approximate total size of the state vectors for one batch of URLs, in 64-bit words.
_STATE_WORDS = 1 << 16


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``.

    In both patterns, ``?`` matches one character and ``*`` matches zero or more; host wildcards
    never match beyond the host. Host matching is case-insensitive; path matching is case-sensitive.
    """

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def text(self) -> str:
        return self.host + self.path


class WildcardAutomaton:
    """Finds the first rule that matches a canonical URL."""

    def __init__(self, rules: Sequence[Rule]):
        symbols = []
        host_loops = []
        path_loops = []
        accept_bits = []
        for rule in rules:
            symbols.append(_BEGIN)
            host = f"*.{rule.host.translate(_LOWER_CASE)}{_HOST_END}"
            for glob, loop_bits in ((host, host_loops), (f"{rule.path}*", path_loops)):
                for char in glob:
                    if char == "*":
                        loop_bits.append(len(symbols) - 1)
                    else:
                        symbols.append(None if char == "?" else char)
            accept_bits.append(len(symbols) - 1)

        # Build masks for each character used in the rules, plus a final catch-all class.
        alphabet = sorted({_BEGIN, _HOST_END, *symbols} - {None})
        self._words = len(symbols) // 64 + 1
        self._classes = np.full(ord(alphabet[-1]) + 2, len(alphabet), np.int32)
        self._classes[[ord(char) for char in alphabet]] = range(len(alphabet))
        codes = np.array([ord(symbol) if symbol else -1 for symbol in symbols])
        advance_bits, loop_bits = [], []
        for char in [*alphabet, None]:
            is_url_char = char not in (_BEGIN, _HOST_END)
            matches = (codes == (ord(char) if char else -1)) | (
                codes == -1
            ) & is_url_char
            advance_bits.append(self._mask(np.flatnonzero(matches)))
            loop_bits.append(self._mask(path_loops + host_loops * is_url_char))
        self._advances = np.array(advance_bits)
        self._stays = np.array(loop_bits)
        self._last_bits, self._accepting = np.array(accept_bits), self._mask(
            accept_bits
        )

    def first_fits(self, urls: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching rule for each canonical URL, or -1 if none."""
        batch_size = max(1, _STATE_WORDS // self._words)
        return np.concatenate(
            [
                self._run(urls[i : i + batch_size])
                for i in range(0, len(urls), batch_size)
            ]
        )

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        flags = np.zeros(64 * self._words, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")

    def _run(self, urls: Sequence[str]) -> np.ndarray:
        code_points = np.frombuffer("".join(urls).encode("utf-32-le"), "<u4")
        classes = self._classes.take(code_points, mode="clip")
        lengths = np.array([len(url) for url in urls])
        states = np.tile(self._advances[self._classes[ord(_BEGIN)]], (len(urls), 1))
        active = np.arange(len(urls))
        pos = start_offsets(lengths)
        current = states
        ends = pos + lengths
        while len(active):
            pos = pos + 1
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> 63
            current = (
                shifted & self._advances[classes[pos]]
                | current & self._stays[classes[pos]]
            )
            # Stop at the end of a URL, or as soon as every rule has either matched or failed.
            pending = (pos + 1 < ends) & (current & ~self._accepting).any(axis=1)
            if not pending.all():
                states[active[~pending]] = current[~pending]
                active = active[pending]
                pos = pos[pending]
                ends = ends[pending]
                current = current[pending]
        states &= self._accepting
        word_idx = (states != 0).argmax(axis=1)
        bits = states[np.arange(len(urls)), word_idx]
        first_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self._last_bits, first_bit), -1)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the matched ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the
    path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. The longest matching rule takes precedence, with ties going to block rules. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Rows are classified independently,
    with no URL length limit and no shuffle.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {"allow", "block"}:
        raise ValueError('a verdict must be "allow" or "block"')
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.text), rule.verdict != "block", rule.text)
    )
    automaton = WildcardAutomaton(ranked_rules)
    outcomes = pa.array(
        [*((rule.text, rule.verdict) for rule in ranked_rules), (None, default)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    def classify(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_fits(urls.to_pylist()) % len(outcomes))

    host, path = (
        F.ifnull(F.regexp_extract("url", _HOST_AND_PATH, n), F.lit("")) for n in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(pack_row(pages), host.alias("host"), path.alias("path"))
    canonical_url = F.concat(F.lit(f"{_BEGIN}."), "host", F.lit(_HOST_END), "path")
    outcome = F.arrow_udf(classify, "rule string, verdict string")(canonical_url)
    return unpack_row(
        parsed.withColumn("outcome", outcome).select(*parsed.columns, "outcome.*")
    )
