"""Helpers for building small test corpora. All words, languages and people are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
}
SYLLABLES = {
    "aa": "ka lo mi tu ra ne po si".split(),
    "bb": "zré üng ost whi edd qué ßa yx".split(),
}

Rows = Iterable[Mapping | str | None]


def random_text(num_words: int, seed: object, lang: str = "aa") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = random_text(1, rng.random())
    return " ".join(words)


def table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from strings or mappings. IDs default to the row index."""
    rows = [row if isinstance(row, Mapping) else {"text": row} for row in rows]
    return pa.Table.from_pylist(
        [{"doc_id": i, "item_id": i, **row} for i, row in enumerate(rows)],
        SCHEMAS[name],
    )


def create_df(spark: SparkSession, rows: Rows, name: str = "documents") -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_corpus(data_dir: Path, **tables: Rows) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, ())), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in ascending ``doc_id`` order, as values for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]
