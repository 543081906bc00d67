"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_arrow_table
from tests.compare import assert_rows_equal
from tickwarden.sources.dataset import get_table_path

Document = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id other group block weight payload start length piece offset spans score tree edits n_words n_tokens ids key "
    "host path rule verdict rank kept item_ids part"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, some containing uppercase or non-ASCII characters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        ("wé", "Ka", "to", "語")[word_id % 4]
        + f"{word_id:x}".translate(_DIGITS_TO_LETTERS)
        for word_id in word_ids
    )


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "ghijklmnop")


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty and very long texts, duplicate rows and IDs, and min/max int64 IDs."""
    return [
        (-(2**63), random_text(901, 30)),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "lone"),
        (9005, random_text(905, 60_000)),
        (9006, random_text(906, 40)),
        (9006, random_text(906, 40)),
        (9007, "a " + random_text(907, 40)),
        (9007, "b " + random_text(908, 40)),
        (9007, None),
        (
            9008,
            "\ufeff😀 no\u00a0break\u2003wide \x00nul\x1c  İß <|endoftext|> it's\n\n 3.14 ",
        ),
        (None, random_text(909, 40)),
        (2**63 - 1, random_text(901, 30)),
    ]


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Build a DataFrame with up to three partitions and extra columns whose names collide with the operators' own."""
    schema = StructType.fromDDL(schema_ddl)
    df = spark.createDataFrame(
        make_arrow_table((dict(zip(schema.names, row)) for row in rows), schema)
    ).coalesce(3)
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    ).checkpoint()


def texts_by_id(documents: Iterable[Document]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, ordered by ID. Null text is treated as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in documents if doc_id is not None)
    )


def make_string_array(texts: Iterable[str]) -> pa.Array:
    return pa.array(list(texts), pa.string())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query over the corpus tables."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{get_table_path(data_dir, name)}')"
        )
    expected = connection.execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows_equal(df, expected.fetchall())
