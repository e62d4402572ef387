"""Read corpus tables, each stored as a Parquet file or directory named `NAME.parquet` in a common folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns.

    - `documents`: `doc_id`, `text`, `source`;
    - `labels`: `doc_id`, `quality` (1 for good, 0 for bad), for a subset of the documents;
    - `benchmark`: `item_id`, `text`;
    - `embeddings`: `vec_id`, `embedding`.
    """
    return spark.read.parquet(f"{folder}/{name}.parquet")
