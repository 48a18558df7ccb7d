"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fraudloom.llm.corpus import TABLES
from tests.builders import make_arrow_table, frame

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a\u00a0b\u2003c\x85d \x00 \x1c",
    "𝔘ñí ∑ 漢字 🙂 Ωmega",
    "x" * 70_000,
]
# Column names that the operators use internally or that need quoting.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "hash",
    "hashes",
    "count",
    "word",
    "labels",
    "draw",
    "version",
    "block",
    "_salt",
    "a.b",
)


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    """Generate `count` words of text, with ten words per sentence and three sentences per line."""
    separators = (
        ".\n" if i % 30 == 29 else ". " if i % 10 == 9 else " " for i in range(count)
    )
    return (
        "".join(
            word + separator for word, separator in zip(words(count, seed), separators)
        ).rstrip(". \n")
        + "."
    )


def junk(count: int, seed: int) -> str:
    """Generate one of four variants of spam text, selected by `seed`."""
    tokens = words(count, seed)
    variants = [
        "!! ".join(tokens).upper(),
        "$$$ ".join(tokens),
        " | ".join(tokens),
        " ".join(sorted(tokens[:5] * (count // 5))),
    ]
    return variants[seed % 4]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def are_colliding_columns_preserved(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema_ddl in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), StructType.fromDDL(schema_ddl)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
