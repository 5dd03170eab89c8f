"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import collect_sorted_rows
from visitloom.sources.tables import create_local_df
from visitloom.sql import get_query_sql

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er in an re ed ing st ly wh".split(),
    "bb": "sch ein ich ber keit ü au ge tz er".split(),
    "cc": "ción os ado ñ ue que ra ll es an".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score leaks key row text_ source report parts pattern count length ids part rank host rule _lane of".split()


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a two-partition DataFrame with extra columns whose names collide with the operators' own columns."""
    df = create_local_df(spark, rows, StructType.fromDDL(schema_ddl)).coalesce(2)
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def edge_case_documents(long_doc_words: int = 20_000) -> list[tuple]:
    """Return edge-case document rows.

    Covers null, empty, blank and very long texts; null, negative and duplicate IDs; a duplicate row; and unusual
    characters.
    """
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (None, "no id"),
        (None, None),
        *[(-4, "Twice the same row.")] * 2,
        (-5, "one id"),
        (-5, "with two texts"),
        (-6, "É é   x\x00y 文字 😀 İ é <|endoftext|> it's  \n\n 12,5."),
        (-(2**63), generate_text("long", long_doc_words)),
    ]


def run_reference_sql(query, dataset_dir: str) -> list[tuple]:
    """Run the query's reference SQL in DuckDB against a dataset directory and return the sorted rows."""
    with duckdb.connect() as conn:
        for path in Path(dataset_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return collect_sorted_rows(conn.sql(get_query_sql(query)).to_arrow_table())
