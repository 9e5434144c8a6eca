"""Small corpus tables for the tests. All texts, names, addresses and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from fundmix.llm.tables import SCHEMAS
from tests.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\x00",
    "...",
    "12 34",
    "x",
    "Ünï çödé 😀 字 İ ΣΑΣ",
    "a" * 100_000,
    "word " * 200_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at zero."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def collect_column(df: DataFrame, column: str, order_by: str = "doc_id") -> list:
    return df.select(order_by, column).toArrow().sort_by(order_by)[column].to_pylist()


def generate_words(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne pu ra si to ve zu"
) -> list[str]:
    """Generate random words, varied enough that two texts rarely share a bigram."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
    expected = connection.sql(sql)
    assert (
        df.columns == expected.columns
        and duckdb.from_arrow(df.limit(0).toArrow()).types == expected.types
    )
    assert_same_rows(df, expected.fetchall())
