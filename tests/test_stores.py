import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from fundmill.sources.files import Folder
from fundmill.sources.ranges import Between
from fundmill.sources.text_outputs import (
    read_code_lists,
    write_code_list,
    write_code_lists,
)
from fundmill.sources.versions import Progress
from fundmill.workspace import scratch_folder, shared_folder
from tests.comparison import assert_same_rows

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
SCHEMA = "code long, dt date"


def test_table_replace_is_atomic(spark, outputs, stop_at):
    table = outputs.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version_df = table.replace(spark.range(2))
    stop_at(Folder, "write_text")
    with pytest.raises(InterruptedError):
        table.replace(spark.range(5))
    assert table.read().count() == 2
    table.replace(spark.range(7))
    assert (first_version_df.count(), table.read().count()) == (2, 7)


def test_current_version_is_resolved_without_listing_all_versions(
    spark, tmp_path, monkeypatch, stop_at
):
    for version in range(1, 298):
        (tmp_path / f"v{version:06d}").mkdir()
    progress = Progress(spark, str(tmp_path))
    original_names = Folder.names
    listings = []
    progress.record({"first": 298})

    def capture_listing(*args):
        listings.append(original_names(*args))
        return listings[-1]

    monkeypatch.setattr(Folder, "names", capture_listing)
    progress.record({"last": 299})
    stop_at(Folder, "write_text")
    with pytest.raises(InterruptedError):
        progress.record({"last": 300})
    assert progress.read() == {"first": 298, "last": 299}
    progress.record({"last": 301})
    assert progress.read() == {"first": 298, "last": 301}
    assert (tmp_path / "v000301").exists() and max(map(len, listings)) <= 2


def test_failed_check_publishes_nothing(spark, outputs):
    def fail_check(written_df):
        raise ValueError(written_df.count())

    with pytest.raises(ValueError, match="3"):
        outputs.table("numbers").replace(spark.range(3), check=fail_check)
    assert not outputs.table("numbers").exists()


def test_compaction_of_appended_parts_preserves_rows_and_ranges(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr("fundmill.sources.stored.PARTS_PER_FOLD", 3)
    table, part_counts = outputs.table("numbers"), []
    for batch_id in sorted([*range(19), 3, 9]):
        table.append(
            spark.range(batch_id, batch_id + 1),
            f"batch-{batch_id}",
            {"rows": 1, "ranges": {"id": [batch_id] * 2}},
        )
        part_counts.append(len(table.parts_matching([])))
    assert_same_rows(table.read(), spark.range(19))
    assert max(part_counts) <= 6 and part_counts[-1] == 3
    assert_same_rows(
        table.read_parts(table.parts_matching([Between("id", 10, 11)])),
        spark.range(9, 18),
    )


def test_appending_same_part_is_idempotent(spark, outputs):
    table = outputs.table("numbers")
    for start, part in [(0, "a"), (1, "b"), (1, "b")]:
        table.append(spark.range(start, start + 1), part)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_monthly_table_rewrites_only_affected_partitions(spark, outputs):
    table = outputs.monthly_table("bars")
    table.merge(
        spark.createDataFrame([(1, DECEMBER), (1, JANUARY)], SCHEMA),
        lambda df: df.distinct(),
    )
    december_files = table.read_periods([DECEMBER]).inputFiles()

    updates_df = spark.createDataFrame(
        [(1, JANUARY), (2, JANUARY), (1, FEBRUARY)], SCHEMA
    )
    assert table.merge(updates_df, lambda df: df.distinct()) == [JANUARY, FEBRUARY]
    assert_same_rows(
        table.read(), [(1, DECEMBER), (1, JANUARY), (2, JANUARY), (1, FEBRUARY)]
    )
    assert table.read_periods([DECEMBER]).inputFiles() == december_files

    table.replace_periods(updates_df.limit(0), [JANUARY])
    assert table.periods() == [DECEMBER, FEBRUARY]


def test_daily_table_overwrites_only_specified_partitions(spark, outputs):
    table = outputs.daily_table("bars", SCHEMA)
    days = [DECEMBER, JANUARY, FEBRUARY]
    table.replace_periods(
        spark.createDataFrame(
            [(code, day) for code in (3, 1, 2) for day in days], SCHEMA
        ),
        days,
    )
    december_files = sorted(
        Path(outputs.root).glob("bars/*/year=2024/day=2024-12-01/*.parquet")
    )
    assert pq.read_table(december_files)["code"].to_pylist() == [1, 2, 3]

    table.replace_periods(
        spark.createDataFrame([(9, JANUARY)], SCHEMA), [JANUARY, FEBRUARY]
    )
    assert_same_rows(
        table.read(), [(1, DECEMBER), (2, DECEMBER), (3, DECEMBER), (9, JANUARY)]
    )
    assert sorted(table.read_periods([DECEMBER]).inputFiles()) == [
        f"file://{path}" for path in december_files
    ]


def test_code_lists_are_written_as_json_without_path_traversal(spark, tmp_path):
    rows = [
        ("a", 'x"\n'),
        ("a", "510050.OF"),
        ("a", "000300.SH"),
        ("a", "510050.OF"),
        ("../b", "1"),
    ]
    codes_df = spark.createDataFrame(rows, "list_name string, code string")
    write_code_lists(codes_df, str(tmp_path / "lists"))
    files = {
        path.name: json.loads(path.read_text())
        for path in tmp_path.glob("lists/v000001/*[ab].json")
    }
    assert files == {
        "a.json": ["000300.SH", "510050.OF", 'x"\n'],
        "%2E%2E%2Fb.json": ["1"],
    }
    assert_same_rows(
        read_code_lists(spark, str(tmp_path / "lists")).drop("position"), set(rows)
    )

    write_code_list(codes_df.limit(0), str(tmp_path / "none"))
    assert json.loads((tmp_path / "none/v000001/codes.json").read_text()) == []


def test_large_code_list_is_written_in_batches_and_read_in_splits(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    set_conf("spark.sql.files.maxPartitionBytes", 500)
    write_code_lists(
        spark.range(600).selectExpr(
            "string(id % 2) list_name", "lpad(id, 6, '0') code"
        ),
        str(tmp_path),
    )
    assert json.loads((tmp_path / "v000001/1.json").read_text()) == [
        f"{code:06d}" for code in range(1, 600, 2)
    ]
    expected = [(str(code % 2), code // 2 + 1, f"{code:06d}") for code in range(600)]
    assert_same_rows(read_code_lists(spark, str(tmp_path)), expected)


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(recorded_dirs), None),
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", "hdfs:///shared/")
    assert scratch_folder(session).startswith("hdfs:///shared/fundmill-")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(shared_folder(make_fake_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", None))
