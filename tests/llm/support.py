"""Small corpora. All texts are made up for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import physical_plan, capture_writes

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x00",
    "😀 é ß İ 漢字",
    "x" * 50_000,
    "again " * 20_000,
]
# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = [
    "version",
    "row",
    "count",
    "block",
    "score",
    "kept",
    "spans",
    "start",
    "label",
    "rest",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding columns with conflicting names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(table).withColumns(extra_columns).repartition(partitions)
    )


def read_sample_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    syllables = ("ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru")
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(length))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    records = df.toArrow().to_pylist()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def uses_python_worker(spark: SparkSession, monkeypatch, build_df) -> bool:
    """Return whether the ``build_df`` result or any intermediate write needs a Python worker."""
    written = capture_writes(spark, monkeypatch)
    plans = "".join(map(physical_plan, [build_df(), *written]))
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", plans))
