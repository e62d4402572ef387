"""Read and write Arrow IPC files, the interchange format for bars. All decoding and encoding runs in Spark tasks.

The files use unsigned integers, which Spark does not support, so they are upcast on read and downcast on write.

Outputs include min/max statistics for their keys: per file in the manifest, and per record batch in a sidecar file.
Filtered reads use them for data skipping: files that cannot match are pruned during planning, and tasks skip batches
that cannot match.
"""

import json
import posixpath
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fundmill.functions.dates import month_start
from fundmill.operators.ordering import sort_into_equal_partitions
from fundmill.operators.screening import ValidationResult
from fundmill.schemas import BAR_KEY, PRICES, schema_ddl
from fundmill.sources.files import (
    DataFile,
    Folder,
    TaskFiles,
    arrow_location,
    list_data_files,
    whole_file,
)
from fundmill.sources.ranges import (
    Condition,
    RangeStats,
    merge_range_stats,
    compute_range_stats,
    matches,
    may_match,
)
from fundmill.sources.splits import file_splits
from fundmill.sources.versions import current_version, new_version
from fundmill.tasks import (
    Batches,
    arrow_schema,
    rebatched,
    iter_rows,
    iter_sorted_groups,
)
from fundmill.workspace import stage

# Storage types of a bar's integer columns in interchange files.
UNSIGNED_TYPES = {
    **dict.fromkeys(("code", *PRICES, "trades_count", "netvalue"), pa.uint32()),
    **dict.fromkeys(("volume", "amount"), pa.uint64()),
}

# Approximate number of values per batch sent to Spark, so wide tables use no more memory than narrow ones.
VALUES_PER_TRANSFER = 2**17

# A record batch is the smallest unit a read decodes. Histories use small batches of about fifty funds for one month.
BATCH_ROWS = 8_192
HISTORY_BATCH_ROWS = 1_024

EXTENTS_FILE = "_{}.ranges.json"


def _candidate_files(
    spark: SparkSession, path: str, where: Sequence[Condition] = ()
) -> list[DataFile]:
    """List the files at `path`. For a published output, use its manifest and prune files that cannot match."""
    version = current_version(Folder(spark, path))
    if version is None or "files" not in version.manifest:
        return list_data_files(spark, version.uri if version else path)
    candidates = (file for file in version.manifest["files"] if may_match(file, where))
    return [
        DataFile(f"{version.uri}/{file['name']}", file["name"], file["size"])
        for file in candidates
    ]


def _candidate_batches(
    uri: str, count: int, where: Sequence[Condition]
) -> Sequence[int]:
    """Return the indices of record batches that may match, or all indices if the file has no statistics sidecar."""
    folder, name = posixpath.split(uri)
    fs, fs_path = arrow_location(f"{folder}/{EXTENTS_FILE.format(name)}")
    if not where or not fs.get_file_info(fs_path).is_file:
        return range(count)
    with fs.open_input_stream(fs_path) as sidecar:
        return [
            index
            for index, stats in enumerate(json.load(sidecar))
            if may_match(stats, where)
        ]


def _cast_view_types(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cast `string_view` columns to `large_string`. Some writers emit views, which PyArrow can cast but not filter."""
    fields = (
        field.with_type(pa.large_string()) if field.type == pa.string_view() else field
        for field in batch.schema
    )
    return (
        batch.cast(pa.schema(fields))
        if pa.string_view() in batch.schema.types
        else batch
    )


def _rows_per_transfer(schema: pa.Schema) -> int:
    return max(VALUES_PER_TRANSFER // len(schema), 1)


def _decode(
    split: dict,
    schema: pa.Schema,
    where: Sequence[Condition] = (),
    tally: Callable[[int], None] | None = None,
) -> Batches:
    """Yield the split's matching records, cast to `schema`. Unneeded columns are not decompressed.

    For each candidate batch, the filter columns are decoded first, and the rest only if a row matches.
    """
    fs, fs_path = arrow_location(split["uri"])
    with fs.open_input_file(fs_path) as source:
        file_schema = pa.ipc.open_file(source).schema

        def open_reader(columns: Collection[str]) -> pa.RecordBatchFileReader:
            if missing := [name for name in columns if name not in file_schema.names]:
                raise pa.ArrowInvalid(f"{split['file']} lacks the columns {missing}")
            fields = [file_schema.names.index(name) for name in columns]
            return pa.ipc.open_file(
                source,
                options=pa.ipc.IpcReadOptions(
                    included_fields=fields, use_threads=False
                ),
            )

        reader = open_reader(schema.names)
        filter_reader = open_reader({condition.column for condition in where})
        filter_schema = pa.schema(
            (schema if name in schema.names else file_schema).field(name)
            for name in filter_reader.schema.names
        )
        batch_indices = _candidate_batches(
            split["uri"], reader.num_record_batches, where
        )
        start, end = (
            len(batch_indices) * bound // split["parts"]
            for bound in (split["part"], split["part"] + 1)
        )
        max_rows = _rows_per_transfer(schema)
        for index in batch_indices[start:end]:
            batch = (filter_reader if where else reader).get_batch(index)
            batch.validate(full=True)
            if tally:
                tally(len(batch))
            if where:
                if not (
                    mask := matches(_cast_view_types(batch.cast(filter_schema)), where)
                ).true_count:
                    continue
                batch = reader.get_batch(index)
                batch.validate(full=True)
                batch = _cast_view_types(batch).filter(mask)
            for offset in range(0, len(batch), max_rows):
                yield batch.slice(offset, max_rows).select(schema.names).cast(schema)


def _is_corrupt(split: dict, schema: pa.Schema) -> bool:
    """Return whether decoding still fails when the raw bytes are readable. Storage failures raise the same errors."""
    fs, fs_path = arrow_location(split["uri"])
    with fs.open_input_stream(fs_path, compression=None) as source:
        while source.read(2**20):
            pass
    try:
        sum(map(len, _decode(split, schema)))
    except (pa.ArrowException, OSError) as error:
        return not isinstance(error, MemoryError)
    return False


def arrow_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first file's footer."""
    fs, fs_path = arrow_location(_candidate_files(spark, path)[0].uri)
    with fs.open_input_file(fs_path) as source:
        return pa.ipc.open_file(source).schema.names


def read_arrow(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    where: Sequence[Condition] = (),
    decoded: Accumulator | None = None,
) -> DataFrame:
    """Read a file, folder or published output, selecting the `schema` columns of rows that match all of `where`.

    `schema` is optional for outputs of `write_arrow`. Tasks add the row count of every batch they open to `decoded`.
    A corrupt file fails the read. Each action decodes the files again, so `stage` a result that is used more than once.
    """
    if schema is None:
        version = current_version(Folder(spark, path))
        if version is None:
            raise ValueError(
                f"{path} is no published output, so reading it needs a schema"
            )
        schema = version.manifest["schema"]
    read_schema = arrow_schema(schema)

    def decode_splits(splits: Batches) -> Batches:
        add_row_count = decoded.add if decoded else None
        batches = (
            batch
            for split in iter_rows(splits)
            for batch in _decode(split, read_schema, where, add_row_count)
        )
        return rebatched(batches, _rows_per_transfer(read_schema))

    return file_splits(spark, _candidate_files(spark, path, where)).mapInArrow(
        decode_splits, schema
    )


def _manifest_stats(spark: SparkSession, path: str) -> RangeStats | None:
    version = current_version(Folder(spark, path))
    return version and version.manifest.get("extent")


def latest_date(spark: SparkSession, path: str) -> date | None:
    """Return the maximum `dt` at `path` from the manifest, falling back to a scan of that column only."""
    if not (stats := _manifest_stats(spark, path)):
        return read_arrow(spark, path, "dt date").agg(F.max("dt")).first()[0]
    return max(map(date.fromisoformat, stats["ranges"].get("dt", [])), default=None)


def count_records(spark: SparkSession, path: str) -> int:
    """Return the number of bars at `path` from the manifest, falling back to a scan of the `dt` column only."""
    stats = _manifest_stats(spark, path)
    return stats["rows"] if stats else read_arrow(spark, path, "dt date").count()


def scan_files(
    spark: SparkSession,
    files: Sequence[DataFile],
    schema: str,
    split_bytes: int | None = None,
) -> ValidationResult:
    """Read possibly corrupt files, adding `file`, `file_number` (in input order) and a 1-based `position`.

    Each split is decoded once into shared storage and ends with a summary row holding its record count and any error.
    The summaries are used to reject corrupt files entirely and to compute the row offsets of the remaining splits.
    """
    decoded_ddl = f"file string, file_number long, part long, position long, records long, problem string, {schema}"
    read_schema = arrow_schema(schema)
    decoded_schema = arrow_schema(decoded_ddl)

    def decode_splits(splits: Batches) -> Batches:
        for split in iter_rows(splits):
            row_count, error_msg = 0, None
            split_row = pa.RecordBatch.from_pylist([split], decoded_schema)
            try:
                for batch in _decode(split, read_schema):
                    data = dict(
                        zip(read_schema.names, batch.columns),
                        position=row_count + 1 + np.arange(len(batch)),
                    )
                    metadata = split_row.drop_columns(list(data)).take(
                        np.zeros(len(batch), int)
                    )
                    yield pa.record_batch(
                        data | dict(zip(metadata.schema.names, metadata.columns)),
                        schema=decoded_schema,
                    )
                    row_count += len(batch)
            except (pa.ArrowException, OSError) as error:
                if not _is_corrupt(split, read_schema):
                    raise
                error_msg = str(error)
            yield pa.RecordBatch.from_pylist(
                [split | {"records": row_count, "problem": error_msg}], decoded_schema
            )

    decoded = stage(
        file_splits(spark, files, split_bytes).mapInArrow(decode_splits, decoded_ddl)
    )
    file_window = Window.partitionBy("file_number")
    split_summaries = decoded.where("records IS NOT NULL").select(
        "file",
        "file_number",
        "part",
        F.min("problem").over(file_window).alias("reason"),
        (F.sum("records").over(file_window.orderBy("part")) - F.col("records")).alias(
            "earlier"
        ),
    )
    # Stage the summaries so they are computed once and Spark knows their size before shuffling records for the join.
    split_summaries = stage(split_summaries)
    valid_splits = split_summaries.where("reason IS NULL").select(
        "file_number", "part", "earlier"
    )
    records = decoded.where("position IS NOT NULL").join(
        valid_splits, ["file_number", "part"]
    )
    return ValidationResult(
        records.select(
            "file",
            "file_number",
            F.expr("earlier + position AS position"),
            *read_schema.names,
        ),
        split_summaries.where("reason IS NOT NULL AND part = 0").select(
            "file", "reason"
        ),
    )


def scan_arrow(
    spark: SparkSession, path: str, schema: str, split_bytes: int | None = None
) -> ValidationResult:
    """Run `scan_files` on a single file, or on a folder's files in name order."""
    return scan_files(spark, _candidate_files(spark, path), schema, split_bytes)


def _write_ipc_file(
    sink: pa.NativeFile, schema: pa.Schema, batches: Batches, codec: str | None
) -> list[RangeStats]:
    """Write one IPC file and return the range statistics of each record batch."""
    batch_stats = []
    with pa.ipc.new_file(
        sink,
        schema,
        options=pa.ipc.IpcWriteOptions(compression=codec, use_threads=False),
    ) as writer:
        for batch in filter(len, batches):
            writer.write_batch(batch.select(schema.names).cast(schema))
            batch_stats.append(compute_range_stats(batch))
    return batch_stats


def _write_part(
    target: TaskFiles, schema: pa.Schema, batches: Batches, codec: str | None
) -> dict:
    """Write a task's part file and its statistics sidecar, and return the file's manifest entry."""
    name = target.new_name("arrow")
    with target.create(name) as sink, target.create(
        EXTENTS_FILE.format(name)
    ) as sidecar:
        batch_stats = _write_ipc_file(sink, schema, batches, codec)
        sidecar.write(json.dumps(batch_stats).encode())
        return {"name": name, "size": sink.tell(), **merge_range_stats(batch_stats)}


def _file_schema(rows: DataFrame, types: Mapping[str, pa.DataType]) -> pa.Schema:
    fields = to_arrow_schema(rows.schema)
    return pa.schema(
        {
            f.name: types.get(f.name, f.type) if pa.types.is_integer(f.type) else f.type
            for f in fields
        }
    )


def out_of_range_flags(
    rows: DataFrame, types: Mapping[str, pa.DataType] = UNSIGNED_TYPES
) -> dict[str, Column]:
    """Map each column stored as unsigned to a predicate that is true for values outside its type's range."""
    unsigned = (
        field
        for field in _file_schema(rows, types)
        if pa.types.is_unsigned_integer(field.type)
    )
    return {
        f.name: F.expr(
            f"{f.name} NOT BETWEEN 0 AND {2 ** min(f.type.bit_width, 63) - 1}"
        )
        for f in unsigned
    }


def _materialize_with_stats(
    rows: DataFrame,
    types: Mapping[str, pa.DataType],
    from_storage: bool,
    tally: Observation | None,
) -> tuple[DataFrame, dict]:
    """Return `rows`, staged if needed, with their `count`, `last_dt` and the columns that must stay `signed`."""
    signed = (
        F.when(F.bool_or(out_of_range), name)
        for name, out_of_range in out_of_range_flags(rows, types).items()
    )
    last_dt = "max(dt)" if "dt" in rows.columns else "CAST(NULL AS DATE)"
    metrics = (
        F.expr("count(*) AS count"),
        F.expr(f"{last_dt} AS last_dt"),
        F.concat_ws(" ", *signed).alias("signed"),
    )
    if tally:
        return rows, tally.get | {"signed": ""}
    if from_storage:
        return rows, rows.select(*metrics).first().asDict()
    observation = Observation()
    return stage(rows.observe(observation, *metrics)), observation.get


def write_arrow(
    rows: DataFrame,
    folder: str,
    name: str,
    order: Sequence[str] = (),
    compression: str | None = "zstd",
    types: Mapping[str, pa.DataType] = UNSIGNED_TYPES,
    from_storage: bool = False,
    cluster: Column | None = None,
    batch_rows: int = BATCH_ROWS,
    tally: Observation | None = None,
) -> str:
    """Publish `rows` as Arrow part files under `folder/name`, replacing any previous output, and return that path.

    `{last_dt}` in the name is replaced with the latest `dt`, or `undated`. All files share one schema, in which a
    column in `types` stays signed only if it has an out-of-range value. Rows are sorted by `cluster` and then by
    `order`, and no record batch spans two clusters. Rows are staged first, unless `from_storage` indicates that they
    are read from storage without a shuffle.

    If `validate_rows` has already staged the rows and rejected those that do not fit `types`, pass its observation as
    `tally` to avoid another scan.

    Tasks write directly to the final location. The manifest commits the write by listing the file from one successful
    attempt per task.
    """
    rows, stats = _materialize_with_stats(rows, types, from_storage, tally)
    schema = _file_schema(
        rows,
        {column: types[column] for column in types.keys() - stats["signed"].split()},
    )
    output = Folder(
        rows.sparkSession,
        f"{folder}/{name.replace('{last_dt}', str(stats['last_dt'] or 'undated'))}",
    )
    is_clustered = cluster is not None
    keyed_df, sort_keys = (
        (rows.withColumn("_cluster", cluster), ["_cluster", *order])
        if is_clustered
        else (rows, order)
    )
    with new_version(output) as version:
        output.create(version.name)
        target = TaskFiles(version.uri)

        def write_partition(batches: Batches) -> Batches:
            groups = (
                (group for _, group in iter_sorted_groups(batches, "_cluster"))
                if is_clustered
                else [batches]
            )
            output_batches = chain.from_iterable(
                rebatched(group, batch_rows) for group in groups
            )
            if (first_batch := next(output_batches, None)) is not None:
                entry = _write_part(
                    target, schema, chain([first_batch], output_batches), compression
                )
                yield pa.record_batch({"entry": [json.dumps(entry)]})

        sorted_df = (
            sort_into_equal_partitions(keyed_df, sort_keys, stats["count"])
            if sort_keys
            else keyed_df
        )
        files = [
            json.loads(row.entry)
            for row in sorted_df.mapInArrow(write_partition, "entry string").collect()
        ]
        files = files or [_write_part(target, schema, iter(()), compression)]
        names = [file["name"] for file in files]
        target.discard_all_but({*names, *map(EXTENTS_FILE.format, names)})
        schema_metadata = {
            "schema": schema_ddl(rows),
            "types": {field.name: str(field.type) for field in schema},
        }
        version.manifest = schema_metadata | {
            "extent": merge_range_stats(files),
            "files": files,
        }
    return output.uri


def write_history(
    bars: DataFrame,
    folder: str,
    name: str,
    from_storage: bool = False,
    tally: Observation | None = None,
) -> str:
    """Write bars with `write_arrow`, clustered by month and sorted by fund and date within each month.

    A single-day read then decodes one month, and a single-fund read decodes one small batch per month. If bars were
    sorted by fund alone, every batch would span all dates.
    """
    layout = {
        "cluster": month_start("dt"),
        "order": BAR_KEY,
        "batch_rows": HISTORY_BATCH_ROWS,
    }
    return write_arrow(
        bars, folder, name, from_storage=from_storage, tally=tally, **layout
    )


def write_day_files(
    bars: DataFrame, days: Collection[date], folder: str, pattern: str
) -> dict[date, DataFile]:
    """Write one uncompressed file for each of `days`, even if it has no bars, with unsigned types and sorted by `code`.

    Each file is named `pattern.format(day=day)` under `folder` and atomically replaces any existing file.
    """
    spark = bars.sparkSession
    schema = _file_schema(bars, UNSIGNED_TYPES)
    root = Folder(spark, folder)
    names = {day: pattern.format(day=day) for day in days}
    uris = {day: f"{root.uri}/{name}" for day, name in names.items()}
    for parent in set(map(posixpath.dirname, names.values())):
        root.create(parent)

    def write_partition(batches: Batches) -> Batches:
        for day, day_batches in iter_sorted_groups(batches, "dt"):
            records = (batch.filter(batch["code"].is_valid()) for batch in day_batches)
            with whole_file(uris[day]) as sink:
                _write_ipc_file(sink, schema, records, None)
                size = sink.tell()
            yield pa.record_batch({"dt": [day], "size": [size]})

    # Add a placeholder row with a null code for each day, so that days without bars still get a file.
    df = bars.unionByName(
        spark.createDataFrame([(day,) for day in days], "dt date"),
        allowMissingColumns=True,
    )
    sizes = (
        df.repartition("dt")
        .sortWithinPartitions("dt", "code")
        .mapInArrow(write_partition, "dt date, size bigint")
    )
    return {
        day: DataFile(uris[day], names[day], size)
        for day, size in sorted(sizes.collect())
    }
