"""Store token sequences as length-delimited binary records, with an offset index for random access.

A `.records` file uses TFRecord framing. All integers are little-endian.

    record    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload
    payload   int64 doc_id | uint8 whether doc_id is set | uint8 bytes per token ID, 2 or 4 | token IDs

The matching `.index` file holds three int64 values per record: its offset, size and token count.
Each task attempt writes its own files, and only those listed in the Parquet table `files` are part of the output.
Spark commits that table, so a lost executor can leave orphaned files but never missing or duplicate records.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.llm.crc32c import Crc32c
from fundmill.llm.frames import CachedBroadcast, doc_id, sanitized_text
from fundmill.llm.ragged import sizes_to_bounds, chunk_by_bytes, chunk_by_size
from fundmill.llm.tokens import END_ID, ID_TYPE, Encoder
from fundmill.operators.ordering import salted_sort
from fundmill.sources.files import Folder, arrow_location
from fundmill.sources.versions import current_version, new_version
from fundmill.tasks import Batches, iter_rows

PAYLOAD_OF_RECORD = slice(12, -4)
PAYLOAD_HEADER = "<q?B"

FILE_BYTES = 256 * 2**20
CHUNK_BYTES = 4 * 2**20

FILES = "name string, task int, tokens_before bigint, tokens bigint"
ENTRIES = "name string, offset bigint, size bigint, start bigint"
SEQUENCES = "doc_id bigint, start bigint, ids binary"


def frame_records(payloads: list[bytes], crc: Crc32c) -> list[bytes]:
    def with_checksums(parts: list[bytes]) -> Iterator[bytes]:
        return (
            part + struct.pack("<I", checksum)
            for part, checksum in zip(parts, crc.masked(parts))
        )

    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    return [
        header + body
        for header, body in zip(with_checksums(lengths), with_checksums(payloads))
    ]


def _encode_records(
    batches: Batches, encoder: Encoder, file_bytes: int
) -> Iterator[tuple[int, bytes, int]]:
    """Yield each document's file index within the task, framed record and token count."""
    crc = Crc32c()
    id_width = 2 if encoder.largest_id < 2**16 else 4
    bytes_written = 0
    for docs in (
        batch[rows]
        for batch in batches
        for rows in chunk_by_bytes(batch["text"], CHUNK_BYTES)
    ):
        sequences = encoder.encode(docs["text"])
        payloads = [
            struct.pack(PAYLOAD_HEADER, key or 0, key is not None, id_width)
            + ids.astype(f"<u{id_width}").tobytes()
            for key, ids in zip(docs["doc_id"].to_pylist(), sequences)
        ]
        for record, token_count in zip(
            frame_records(payloads, crc), sequences.sizes.tolist()
        ):
            yield bytes_written // file_bytes, record, token_count
            bytes_written += len(record)


def _write_files(records: Iterator[tuple[int, bytes, int]], uri: str) -> Batches:
    (fs, folder), task, tokens_before = (
        arrow_location(uri),
        TaskContext.get().partitionId(),
        0,
    )
    for file_index, file_records in groupby(records, lambda record: record[0]):
        name = f"{task:06d}-{file_index:04d}-{uuid.uuid4().hex}"
        offset = 0
        file_tokens = 0
        with (
            fs.open_output_stream(
                f"{folder}/{name}.records", buffer_size=CHUNK_BYTES
            ) as data_stream,
            fs.open_output_stream(
                f"{folder}/{name}.index", buffer_size=CHUNK_BYTES
            ) as index_stream,
        ):
            for _, record, token_count in file_records:
                data_stream.write(record)
                index_stream.write(struct.pack("<3q", offset, len(record), token_count))
                offset, file_tokens = offset + len(record), file_tokens + token_count
        yield pa.record_batch(
            {
                "name": [name],
                "task": np.int32([task]),
                "tokens_before": [tokens_before],
                "tokens": [file_tokens],
            }
        )
        tokens_before += file_tokens


def _read_indexes(files: Batches, uri: str) -> Batches:
    fs, folder = arrow_location(uri)
    for file in iter_rows(files):
        with fs.open_input_stream(f"{folder}/{file['name']}.index") as stream:
            offsets, sizes, token_counts = (
                np.frombuffer(stream.read(), "<i8").reshape(-1, 3).T
            )
        if token_counts.sum() != file["tokens"]:
            raise OSError(f"Damaged index {file['name']}.index in {uri}")
        names = pa.repeat(file["name"], len(sizes))
        starts = file["start"] + sizes_to_bounds(token_counts)[:-1]
        yield pa.record_batch(
            {"name": names, "offset": offsets, "size": sizes, "start": starts}
        )


def _read_ranges(entries: list[dict], uri: str) -> list[bytes]:
    """Read each entry's bytes, opening each file once and coalescing adjacent records into one request."""
    fs, folder = arrow_location(uri)
    records = {}
    locations = sorted(
        (entry["name"], entry["offset"], entry["size"]) for entry in entries
    )
    for name, file_locations in groupby(locations, lambda location: location[0]):
        spans = np.array(
            [(offset, offset + size) for _, offset, size in file_locations]
        )
        with fs.open_input_file(f"{folder}/{name}.records") as file:
            for run in np.split(
                spans, np.flatnonzero(spans[1:, 0] != spans[:-1, 1]) + 1
            ):
                run_start, run_end = int(run[0, 0]), int(run[-1, 1])
                data = file.read_at(run_end - run_start, run_start)
                records |= {
                    (name, start): data[start - run_start : end - run_start]
                    for start, end in run.tolist()
                }
    return [records[entry["name"], entry["offset"]] for entry in entries]


def _fetch_records(index: Batches, uri: str) -> Batches:
    crc = Crc32c()
    for chunk in (
        batch[rows]
        for batch in index
        for rows in chunk_by_size(batch["size"].to_numpy(), CHUNK_BYTES)
    ):
        entries = chunk.to_pylist()
        records = _read_ranges(entries, uri)
        payloads = [record[PAYLOAD_OF_RECORD] for record in records]
        keys, sequences = [], []
        for entry, record, payload, expected in zip(
            entries, records, payloads, frame_records(payloads, crc)
        ):
            if record != expected:
                raise OSError(
                    f"Damaged record at offset {entry['offset']} of {entry['name']}.records in {uri}"
                )
            key, has_key, id_width = struct.unpack_from(PAYLOAD_HEADER, payload)
            keys.append(key if has_key else None)
            ids = np.frombuffer(
                payload, f"<u{id_width}", offset=struct.calcsize(PAYLOAD_HEADER)
            )
            sequences.append(ids.astype(ID_TYPE).tobytes())
        yield pa.record_batch(
            {
                "doc_id": pa.array(keys, pa.int64()),
                "start": chunk["start"],
                "ids": sequences,
            }
        )


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Publish one record per row under `path`, sorted by ascending `doc_id` within and across files.

    Each record holds the token IDs of the full text followed by `end_id`, so a null or empty text yields only `end_id`.
    Rows with a null `doc_id` come first. Rows with a duplicate `doc_id` are all written, ordered by text hash. Empty
    input produces no record files. Files roll over at a record boundary after about `file_bytes` bytes. Other columns
    are ignored, regardless of their names.
    """
    spark = docs.sparkSession
    encoder = CachedBroadcast(spark, Encoder(tokenizer_file, end_id))
    root = Folder(spark, path)
    rows = docs.select(doc_id(), sanitized_text()).withColumn(
        "content", F.xxhash64("text")
    )
    ordered = salted_sort(rows, ["doc_id", "content"])
    with new_version(root) as version:
        root.create(version.name)
        uri = version.uri
        files = ordered.mapInArrow(
            lambda part: _write_files(
                _encode_records(part, encoder.value, file_bytes), uri
            ),
            FILES,
        )
        files.write.parquet(f"{uri}/files")
        committed_files = spark.read.schema(FILES).parquet(f"{uri}/files")
        task_totals = sorted(
            committed_files.groupBy("task").agg(F.sum("tokens"), F.count("*")).collect()
        )
        task_starts = accumulate(
            (token_count for _, token_count, _ in task_totals), initial=0
        )
        version.manifest = {
            "files": sum(file_count for _, _, file_count in task_totals),
            "task_starts": [
                (row.task, start) for row, start in zip(task_totals, task_starts)
            ],
        }


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read every record as `doc_id`, `start` (its global token offset) and `ids` (uint32 token IDs).

    With `shuffle_seed`, rows are returned in a reproducible random order across all files. Only index entries are
    shuffled; each task then seeks to its records. A length or checksum mismatch fails the read.
    """
    version = current_version(Folder(spark, path))
    if version is None:
        raise FileNotFoundError(f"No records have been published at {path}")
    uri = version.uri
    task_starts = spark.createDataFrame(
        version.manifest["task_starts"], "task int, task_start bigint"
    )
    files = (
        spark.read.schema(FILES)
        .parquet(f"{uri}/files")
        .join(task_starts, "task")
        .selectExpr("name", "task_start + tokens_before AS start", "tokens")
        .repartitionByRange(max(version.manifest["files"], 1), "start")
    )
    if shuffle_seed is None:
        return files.mapInArrow(
            lambda part: _fetch_records(_read_indexes(part, uri), uri), SEQUENCES
        )
    entries = files.mapInArrow(lambda part: _read_indexes(part, uri), ENTRIES)
    shuffled = entries.orderBy(F.xxhash64(F.lit(shuffle_seed), "start"), "start")
    return shuffled.mapInArrow(lambda part: _fetch_records(part, uri), SEQUENCES)
