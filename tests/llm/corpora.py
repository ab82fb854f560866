"""Builders for small test corpora that cover edge cases. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "block",
        "node",
        "size",
        "Score",
        "offset",
        "count",
        "rank",
        "shard",
        "slot",
    ),
    *(
        "start",
        "length",
        "keep",
        "step",
        "label",
        "number",
        "copy",
        "_slice",
        "a.b",
        "c`d",
    ),
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 400) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_document(doc_id, text, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents(seed: int = 1) -> list[dict]:
    """Generate documents with exact and near duplicates, source skew and edge-case rows."""
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.choice([1, 3, 5, 6, 20, 60, 120])) for _ in range(40)
    ]
    texts += [
        apply_random_edits(rng, text, rng.randrange(3))
        for text in rng.choices(texts, k=20)
    ]
    texts += [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "Éé\u00a0ÀB\x1cc \U0001f600 a\x00b",
        "W1  w2\nW3",
    ]
    texts += ["w1 w2 w3", "again " * 300, generate_text(rng, 3000), "x" * 5000]
    languages = ["en", "en", "fr", None]
    sources = ["web", "web", "web", "Books", "é", "", None]
    rows = [
        make_document(7 * index - 20, text, rng.choice(languages), rng.choice(sources))
        for index, text in enumerate(texts)
    ]
    rows += [rows[3], rows[3], rows[60], rows[5] | {"text": "same id as another text"}]
    rows += [
        make_document(None, texts[8]),
        make_document(None, "no id"),
        make_document(None, None, None, None),
    ]
    rng.shuffle(rows)
    return rows


def make_dataframe(
    spark: SparkSession, rows: list, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame of at most two partitions, with ``CONFLICTING_COLUMN_NAMES`` as extra columns."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    table = pa.Table.from_pylist(row_dicts, arrow_schema)
    return spark.createDataFrame(table).coalesce(2).select("*", *extra_columns)
