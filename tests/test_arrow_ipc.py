from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from fundmill.jobs.indices import read_quote_files
from fundmill.operators import ordering
from fundmill.plans.indices import current_closes
from fundmill.sources import arrow_ipc, splits
from fundmill.sources.arrow_ipc import latest_date, read_arrow, scan_arrow, write_arrow
from fundmill.sources.files import arrow_location
from fundmill.sources.ranges import Between
from tests.comparison import arrow_rows, assert_same_rows
from tests.plans import physical_plan
from tests.tables import to_arrow_bytes

BARS_SCHEMA = "code long, dt date, close long, volume double, amount long"


def read_output_tables(path: str, version: int = 1) -> list[pa.Table]:
    files = Path(path.removeprefix("file:")).glob(f"v*{version}/*.arrow")
    return [pa.ipc.open_file(file).read_all() for file in sorted(files)]


def test_output_is_sorted_unsigned_and_named_by_latest_date(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_SORTED_ROWS", 10)
    rows = [
        (code, date(2025, 2, 28 - code % 20), 2**32 - 1, 0.5, 2**63 - 1)
        for code in range(99, 0, -1)
    ]
    path = write_arrow(
        spark.createDataFrame(rows, BARS_SCHEMA),
        str(tmp_path),
        "bars-{last_dt}",
        ["code"],
    )

    assert path.endswith("/bars-2025-02-28")
    tables = read_output_tables(path)
    assert len(tables) > 1
    assert arrow_rows(pa.concat_tables(tables)) == sorted(rows)
    assert tables[0].schema.types == [
        pa.uint32(),
        pa.date32(),
        pa.uint32(),
        pa.float64(),
        pa.uint64(),
    ]
    assert_same_rows(read_arrow(spark, path), rows)
    assert_same_rows(
        read_arrow(spark, path, "amount long, code long"),
        [(row[4], row[0]) for row in rows],
    )


def test_wide_rows_are_read_in_small_batches(spark, tmp_path, monkeypatch):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        *(f"id % 7 AS value_{i}" for i in range(20))
    )
    path = write_arrow(df, str(tmp_path), "wide")
    small_batch_rows = spark.sparkContext.accumulator(0)
    original_rebatched = arrow_ipc.rebatched

    def rebatch_and_count(batches, size):
        for batch in original_rebatched(batches, size):
            small_batch_rows.add(len(batch) * (batch.nbytes < 2**21))
            yield batch

    monkeypatch.setattr(arrow_ipc, "rebatched", rebatch_and_count)
    assert read_arrow(spark, path).count() == small_batch_rows.value == 100_000


def test_zstd_compression_is_applied_when_requested(spark, tmp_path):
    df = spark.range(20_000, numPartitions=1).selectExpr("1L AS code")
    for codec in ("zstd", None):
        write_arrow(df, str(tmp_path), str(codec), compression=codec)
    compressed_size, uncompressed_size = (
        next(tmp_path.glob(f"{codec}/v*/*.arrow")).stat().st_size
        for codec in ("zstd", None)
    )
    assert compressed_size * 20 < uncompressed_size


def test_value_outside_unsigned_range_keeps_column_signed_in_all_files(spark, tmp_path):
    rows = [(1, None, -5, None, 0), (2, None, 2**32, None, None)]
    rows += [(code, None, 1, None, 1) for code in range(9)]
    path = write_arrow(spark.createDataFrame(rows, BARS_SCHEMA), str(tmp_path), "bars")
    assert_same_rows(read_arrow(spark, path), rows)
    types = [table.schema.types for table in read_output_tables(path)]
    assert types == max(len(types), 2) * [
        [pa.uint32(), pa.date32(), pa.int64(), pa.float64(), pa.uint64()]
    ]


@pytest.mark.parametrize(
    "name", ["990484.SH (1).csv", "a#1.csv", "100%.csv", "a%20b?.csv", "行情.csv"]
)
def test_file_names_with_special_characters_resolve_on_non_local_filesystems(name):
    filesystem, path = arrow_location(f"mock:///inbox/{name}")
    assert (filesystem.type_name, path) == ("mock", f"inbox/{name}")


def test_date_filter_prunes_files_for_other_dates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SORTED_ROWS", 10)
    rows = [(code, date(2025, 2, 1 + code % 20), 1, 0.5, 1) for code in range(100)]
    path = write_arrow(
        spark.createDataFrame(rows, BARS_SCHEMA), str(tmp_path), "bars", ["dt"]
    )
    # Corrupt the file with the earliest dates so the read fails unless it is pruned.
    min(tmp_path.glob("bars/*/*.arrow")).write_bytes(b"unreadable")
    assert_same_rows(
        read_arrow(spark, path, where=[Between("dt", low=latest_date(spark, path))]),
        rows[19::20],
    )


def test_skewed_sort_key_produces_balanced_files(spark, tmp_path):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "IF(id % 10 = 0, id, 7) AS code"
    )
    row_counts = [
        len(table)
        for table in read_output_tables(
            write_arrow(df, str(tmp_path), "bars", ["code"])
        )
    ]
    assert sum(row_counts) == 200_000 and max(row_counts) < 70_000


def test_rerun_with_empty_input_overwrites_output(spark, tmp_path):
    df = spark.createDataFrame([(1, None, 2, 3.0, 4)], BARS_SCHEMA)
    write_arrow(df, str(tmp_path / "with space"), "bars")
    path = write_arrow(df.limit(0), str(tmp_path / "with space"), "bars")
    assert read_arrow(spark, path).collect() == []
    assert [table.column_names for table in read_output_tables(path, 2)] == [df.columns]


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = write_arrow(spark.range(3).toDF("code"), str(tmp_path), "bars")
    failing_df = spark.range(40).selectExpr(
        "IF(id < 39, id, raise_error('half-way')) AS code"
    )
    with pytest.raises(Exception, match="half-way"):
        write_arrow(failing_df, str(tmp_path), "bars")
    assert_same_rows(read_arrow(spark, path), [(0,), (1,), (2,)])


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = (
        spark.range(100_000, numPartitions=2)
        .toDF("code")
        .mapInArrow(fail_first_attempt, "code long")
    )
    output_table = pa.concat_tables(
        read_output_tables(write_arrow(df, str(tmp_path), "bars", from_storage=True))
    )
    assert output_table["code"].to_pylist() == list(range(100_000))


@pytest.mark.parametrize("outlives_the_job", [False, True])
def test_complete_file_from_failed_attempt_is_not_committed(
    spark, tmp_path, monkeypatch, outlives_the_job
):
    original_write_part = arrow_ipc._write_part
    if outlives_the_job:
        monkeypatch.setattr(
            arrow_ipc.TaskFiles, "discard_all_but", lambda target, committed: None
        )

    def write_then_fail_first_attempt(*args):
        entry = original_write_part(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return entry

    monkeypatch.setattr(arrow_ipc, "_write_part", write_then_fail_first_attempt)
    df = spark.range(1_000, numPartitions=2).toDF("code")
    path = write_arrow(df, str(tmp_path), "bars", from_storage=True)
    assert (
        len(read_output_tables(path)) == (4 if outlives_the_job else 2)
        and arrow_ipc.count_records(spark, path) == 1_000
    )
    assert_same_rows(read_arrow(spark, path), df)
    assert scan_arrow(spark, path, "code long").accepted.count() == 1_000


def test_write_evaluates_input_once_for_naming_type_inference_and_sorting(
    spark, tmp_path
):
    evaluated_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluated_rows.add(len(batch))
            yield batch

    df = spark.range(500).selectExpr("id - 1 AS code", "DATE '2025-02-21' AS dt")
    path = write_arrow(
        df.mapInArrow(count_rows, df.schema), str(tmp_path), "{last_dt}", ["code"]
    )
    assert (
        evaluated_rows.value == 500
        and path.endswith("2025-02-21")
        and read_output_tables(path)[0]["code"].type == pa.int64()
    )


def test_small_file_listing_does_not_trigger_broadcast_join(spark, tmp_path):
    bars_df = read_arrow(
        spark, write_arrow(spark.range(3).toDF("code"), str(tmp_path), "bars")
    )
    assert "Broadcast" not in physical_plan(
        bars_df.join(spark.range(10**9).toDF("code"), "code")
    )


def test_large_file_is_split_and_rejected_if_any_split_is_corrupt(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(splits, "MIN_TASK_BYTES", 1)
    content = to_arrow_bytes(
        pa.table({"code": pa.array(range(1, 3001), pa.uint32())}), "zstd", batch_rows=70
    )
    (tmp_path / "sound.ipc").write_bytes(content)
    # Simulate corruption by zeroing the magic number of the last zstd frame, leaving the footer intact.
    head, _, tail = content.rpartition(b"\x28\xb5\x2f\xfd")
    (tmp_path / "damaged.ipc").write_bytes(head + bytes(4) + tail)

    records_df, corrupt_files_df = scan_arrow(
        spark, str(tmp_path), "code long", split_bytes=2000
    )
    assert_same_rows(
        records_df.drop("file_number"),
        [("sound.ipc", code, code) for code in range(1, 3001)],
    )
    assert [row.file for row in corrupt_files_df.collect()] == ["damaged.ipc"]
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 1
    with pytest.raises(PythonException):
        read_arrow(spark, str(tmp_path), "code long").collect()


def test_scan_results_do_not_recompute_file_validation(spark, tmp_path):
    for name, codes in [("a", [7, None, 7]), ("empty", []), ("repeat", [7, None, 7])]:
        (tmp_path / name).write_bytes(
            to_arrow_bytes(pa.table({"code": pa.array(codes, pa.uint32())}))
        )
    # Simulate corruption with a file that contains no Arrow data.
    (tmp_path / "broken").write_bytes(b"unreadable")

    records_df, corrupt_files_df = scan_arrow(spark, str(tmp_path), "code long")
    for plan in map(physical_plan, (records_df, corrupt_files_df)):
        assert "Window" not in plan and "Exchange hashpartitioning" not in plan
    expected = [
        (name, *record)
        for name in ("a", "repeat")
        for record in enumerate([7, None, 7], 1)
    ]
    assert_same_rows(records_df.drop("file_number"), expected)
    assert [row.file for row in corrupt_files_df.collect()] == ["broken"]


def test_quotes_without_ids_are_deduplicated_by_file_order(spark, tmp_path):
    day = date(2025, 2, 21)
    for name, codes, closes in [("a", "XY", [1.0, 2.0]), ("b", "YY", [3.0, 4.0])]:
        table = pa.table(
            {
                "index": pa.array(codes, pa.string_view()),
                "dt": [day, day],
                "close": closes,
            }
        )
        (tmp_path / f"{name}.ipc").write_bytes(to_arrow_bytes(table))
    assert_same_rows(
        current_closes(read_quote_files(spark, str(tmp_path))),
        [("X", day, 1.0), ("Y", day, 4.0)],
    )
