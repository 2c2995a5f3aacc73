"""Synthetic test corpora and helpers for collecting results."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "block shard size length prefix word bit bits digest keep_id kept tokens signature copies weight target rate "
    "row piece start offset sequence_id number lot host template score limit count spans fingerprint "
    "dropped_id _salt _key"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete up to ``n_edits`` words."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [random_text(rng, 1)] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_edge_case_rows(seed: int = 1) -> list[tuple]:
    """Build (doc_id, text, lang, source) rows covering every edge case the operators support."""
    rng = random.Random(seed)
    base, passage, long_text, hot_text = (
        random_text(rng, 120),
        random_text(rng, 60),
        random_text(rng, 40_000),
        random_text(rng, 50),
    )
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "\x0b\x0c",
        "a",
        "A",
        "É",
        "é",
        "a b",
        "A\nB",
        "a b",
        "\0",
        "😀 " * 70,
    ]
    texts += [
        "x" * 5000,
        "x" * 4999 + "y",
        "x" * 200 + " y",
        "ab " * 300,
        "ab " * 34,
        "one two three four",
        "one two three four five",
    ]
    texts += [
        long_text,
        long_text.upper(),
        long_text[:-1] + "#",
        f"{passage}\n{random_text(rng, 3)}\n{passage}",
    ]
    texts += [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(30)]
    texts += [
        f"{random_text(rng, rng.randint(0, 30))} {passage}\t{random_text(rng, rng.randint(0, 30))}"
        for _ in range(20)
    ]
    texts += [random_text(rng, rng.randint(1, 200)) for _ in range(30)]
    for _ in range(25):
        texts.append(base := apply_random_edits(rng, base, 3))
    texts += [hot_text] * (len(texts) // 2)
    rng.shuffle(texts)
    ids = [
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *rng.sample(range(-500, 10_000), len(texts) - 3),
    ]
    sources = ["web", "web", "web", "books", "Zines", "ärchive", "", None]
    rows = [
        (doc_id, text, rng.choice(["en", "de", None]), rng.choice(sources))
        for doc_id, text in zip(ids, texts)
    ]
    return [
        *rows,
        rows[5],
        rows[5],
        (rows[6][0], random_text(rng, 40), "en", "web"),
        (None, hot_text, None, None),
        (None,) * 4,
    ]


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null ``doc_id`` to its greatest text, matching the operators that deduplicate by ID."""
    texts: dict[int, str] = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = max(text or "", texts.get(doc_id, ""))
    return texts


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns. Omitted trailing values become null."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
