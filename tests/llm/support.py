"""Test helpers and small corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "input_row salt salts digest key kept host words count rank length piece ids n_words n_tokens component_id "
    "leader band winner copies place repeat draw slice slot shard domain best entries findings part event"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  we'll THEY'RE ''s 'd\n\nx \n y  ",
    "café café İSTANBUL ΟΔΟΣ ǅ ½ ٣٣ 12345",
    "no break　 wide\x85next\x1cunit\x00nul",
    "中文没有空格😀👩‍🔬",
    "a<|endoftext|> b <|startoftext|><|endoftext|><|endof",
    "a" * 3001 + " " * 2000 + "ab" * 999,
]


def make_words(seed: int, num_words: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghilmnoprstu", k=7)) for _ in range(num_words)]


def make_text(seed: int, num_words: int = 80) -> str:
    return " ".join(make_words(seed, num_words))


def make_documents(
    texts: Iterable[str | None], sources: Sequence[str | None] = ("web",)
) -> DataFrame:
    """Create documents with sequential IDs starting at 0, assigning sources round-robin."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return frame(rows, DOCUMENTS_SCHEMA)


def make_documents_with_ids(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create documents with the given IDs and texts, and null in all other columns."""
    return frame(
        [(doc_id, text, None, None, None) for doc_id, text in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("mine")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(
        {
            **extra_columns,
            "a.b": F.lit(1),
            "notes": F.create_map(F.lit("k"), F.lit("v")),
        }
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql_on_tables(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def uses_python_execution(df: DataFrame) -> bool:
    return any(
        node_name in get_physical_plan(df)
        for node_name in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
    )


def count_shuffles(df: DataFrame) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")
