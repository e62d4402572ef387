"""Text outputs for non-Spark consumers: CSV tables and JSON lists of codes."""

import re
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmill.schemas import schema_ddl
from fundmill.sources.exports import CSV_OPTIONS
from fundmill.sources.files import Folder, whole_file
from fundmill.sources.versions import Version, current_version, new_version
from fundmill.tasks import Batches, for_each_partition, iter_sorted_groups
from fundmill.workspace import stage

# Spark's CSV writer trims values by default.
PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Strings may contain line breaks. A null sentinel absent from the data distinguishes quoted empty strings from nulls.
PRESERVE_TEXT_OPTIONS = {"multiLine": True, "nullValue": "\uffff"}


def _require_published_version(spark: SparkSession, path: str) -> Version:
    version = current_version(Folder(spark, path))
    if version is None:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return version


def write_csv(df: DataFrame, path: str) -> None:
    """Publish `df` as CSV with a header. Reading the part files in name order preserves the row order."""
    with new_version(Folder(df.sparkSession, path)) as version:
        df.write.options(**CSV_OPTIONS, **PRESERVE_WHITESPACE_OPTIONS).csv(version.uri)
        version.manifest = {"schema": schema_ddl(df)}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table published by `write_csv`."""
    version = _require_published_version(spark, path)
    return spark.read.options(**CSV_OPTIONS, **PRESERVE_TEXT_OPTIONS).csv(
        version.uri, version.manifest["schema"]
    )


def _file_name(list_name: str) -> str:
    """Build a file name from a data-supplied list name, escaped to prevent path traversal and hidden files."""
    return re.sub("^_", "%5F", quote(list_name, safe="").replace(".", "%2E")) + ".json"


def write_code_lists(
    codes_df: DataFrame, path: str, required: str | None = None
) -> None:
    """Publish one sorted JSON array of distinct `code` values per `list_name`, as `LIST_NAME.json`.

    Empty lists produce no file, except for the list named by `required`. Each file is written by a single task,
    but Spark deduplicates and sorts the codes first, and they are streamed to the file in batches.
    """
    root = Folder(codes_df.sparkSession, path)
    with new_version(root) as version:
        root.create(version.name)
        folder = version.uri

        def write_partition(batches: Batches) -> None:
            for name, group in iter_sorted_groups(batches, "list_name"):
                with whole_file(f"{folder}/{_file_name(name)}") as stream:
                    for index, batch in enumerate(group):
                        entries = pa.ListArray.from_arrays(
                            [0, len(batch)], batch["entry"].cast(pa.string())
                        )
                        stream.write(b",\n" if index else b"[\n")
                        stream.write(pc.binary_join(entries, ",\n")[0].as_buffer())
                    stream.write(b"\n]\n")

        lists_df = (
            codes_df.select("list_name", "code").distinct().repartition("list_name")
        )
        entry = F.regexp_replace(
            F.to_json(F.array("code")), r"(?s)^\[(.*)\]\z", "  $1"
        ).alias("entry")
        for_each_partition(
            lists_df.sortWithinPartitions("list_name", "code").select(
                "list_name", entry
            ),
            write_partition,
        )
        if required and not root.has(f"{version.name}/{_file_name(required)}"):
            root.write_text(f"{version.name}/{_file_name(required)}", "[]\n")


def write_code_list(codes_df: DataFrame, path: str) -> None:
    """Publish the distinct values of `code` as one sorted JSON array, `codes.json`."""
    write_code_lists(
        codes_df.withColumn("list_name", F.lit("codes")), path, required="codes"
    )


def read_code_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read published lists as `list_name`, 1-based `position` and `code`. Large files are split across tasks."""
    # Spark reports URI-encoded file names, so names escaped by `_file_name` must be decoded twice.
    name = F.url_decode(
        F.url_decode(F.substring_index("_metadata.file_name", ".", 1))
    ).alias("list_name")
    code = F.from_json(
        F.format_string("[%s]", F.rtrim("value", F.lit(","))), "array<string>"
    )[0].alias("code")
    lines_df = spark.read.text(_require_published_version(spark, path).uri).where(
        F.col("value").startswith(" ")
    )
    entries_df = stage(
        lines_df.select(
            name,
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("id"),
            code,
        )
    )

    block_key = ["list_name", "file_block_start"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("list_name").orderBy("file_block_start")
    )
    blocks_df = entries_df.groupBy(block_key).agg(
        F.count("*").alias("count"), F.max("id").alias("last_id")
    )
    offsets_df = blocks_df.select(
        *block_key, (cumulative_count - F.col("last_id")).alias("shift")
    )
    return entries_df.join(offsets_df, block_key).selectExpr(
        "list_name", "id + shift AS position", "code"
    )
