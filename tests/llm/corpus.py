"""Small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.tasks import arrow_schema

# Names that collide with the operators' output or temporary columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "spans score overlap sketch content keyword origin _source words row key count high low start ids found "
    "label window url capture range vector shard a.b `quoted`"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate deterministic synthetic text in ten-word sentences."""
    rng = random.Random(seed)
    syllables = "ba che di fo gu la mé no ri su".split()
    words = (
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )
    return " ".join(f"{word}." if i % 10 == 9 else word for i, word in enumerate(words))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (
        -5,
        "Ünïcödé 😀   é ΣΑΣ 中文 \x00 it's <|endoftext|>  <|endoftext|> end,\n\n next ×. ",
    ),
    (2**62, generate_text(1, 150_000)),
    (7, "x" * 20_000),
    (8, generate_text(2, 40)),
    (8, generate_text(2, 40)),
    (9, generate_text(3, 30)),
    (9, generate_text(4, 30)),
    (None, generate_text(5, 30)),
    (None, None),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    pa_schema = arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        F.lit(name if len(name) % 2 else None).cast("string").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    )
    return df.select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def sample_rows(folder: str, name: str) -> list[tuple]:
    """Read the first two columns of a sample table as row tuples."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{folder}/{name}.parquet").columns[:2]
            )
        )
    )
