import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from fundmill.llm import records
from fundmill.llm.crc32c import Crc32c
from fundmill.llm.queries import RECORDS_TOKENIZER, token_records
from fundmill.llm.records import read_records, write_records
from fundmill.llm.tokens import tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, sample_rows

ROWS = [(i, generate_text(i, i)) for i in reversed(range(50))]
CRC = Crc32c()


def bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked(data: bytes) -> bytes:
    checksum = bitwise_crc32c(data)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


def encode_texts(texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_path(RECORDS_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def write(spark, rows, path, **options) -> str:
    write_records(
        documents(spark, rows), str(path), tokenizer_path(RECORDS_TOKENIZER), **options
    )
    return str(path)


@given(
    st.lists(
        st.binary(max_size=90).flatmap(
            lambda data: st.integers(1, 9).map(data.__mul__)
        ),
        max_size=5,
    )
)
@settings(deadline=None)
def test_checksums_match_bitwise_reference(messages):
    assert CRC.plain([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(bitwise_crc32c, messages),
    ]


def test_sample_round_trips_through_record_files(spark, sample_folder):
    doc_ids, texts = zip(*sorted(sample_rows(sample_folder, "documents")))
    encoded_texts = encode_texts(texts)
    token_counts = [len(encoded) // 4 for encoded in encoded_texts]
    expected = list(
        zip(
            doc_ids,
            accumulate(token_counts, initial=0),
            token_counts,
            map(zlib.crc32, encoded_texts),
        )
    )
    assert sorted(token_records(spark, sample_folder).collect()) == expected


def test_edge_case_rows_round_trip_across_tasks_and_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS, *ROWS)
    path = write(spark, zip(doc_ids, texts), tmp_path / "odd #1", file_bytes=1_000)
    actual = read_records(spark, path).orderBy("start").collect()
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(
        zip(doc_ids, encode_texts(texts))
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) // 4 for row in actual[:-1]), initial=0)
    )


def test_files_can_be_parsed_without_the_library(spark, tmp_path):
    write(spark, ROWS, tmp_path, file_bytes=2_000)
    actual = []
    for file in sorted(tmp_path.glob("*/*.records")):
        data, offset = file.read_bytes(), 0
        for entry in struct.iter_unpack("<3q", file.with_suffix(".index").read_bytes()):
            length = data[offset : offset + 8]
            payload = data[offset + 12 :][: int.from_bytes(length, "little")]
            record = length + masked(length) + payload + masked(payload)
            assert data[offset:].startswith(record) and entry == (
                offset,
                len(record),
                (len(payload) - 10) // 2,
            )
            actual.append(np.frombuffer(payload[10:], "<u2").astype("<u4").tobytes())
            offset += len(record)
        assert offset == len(data)
    assert actual == encode_texts([text for _, text in sorted(ROWS)])


def test_shuffled_reads_are_deterministic_permutations(spark, tmp_path):
    path = write(spark, ROWS, tmp_path, file_bytes=2_000, end_id=70_000)
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, path, seed).collect() for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed and shuffled != other_seed and shuffled != unshuffled
    assert sorted(shuffled) == sorted(other_seed) == unshuffled
    assert unshuffled[0].ids == struct.pack("<I", 70_000)


@pytest.mark.parametrize(
    "suffix, position", [("records", 0), ("records", 23), ("index", 16)]
)
def test_read_fails_on_flipped_bit(spark, tmp_path, suffix, position):
    path = write(spark, ROWS, tmp_path)
    file = next(tmp_path.glob(f"*/*.{suffix}"))
    # Flip one bit to simulate file corruption.
    data = bytearray(file.read_bytes())
    data[position] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="Damaged"):
        read_records(spark, path).collect()


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    original_write_files = records._write_files

    def fail_first_attempt(*args):
        yield from original_write_files(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(records, "_write_files", fail_first_attempt)
    assert [
        row.doc_id
        for row in read_records(spark, write(spark, ROWS, tmp_path)).collect()
    ] == list(range(50))
    assert len(list(tmp_path.glob("*/*.records"))) == 2


def test_empty_table_overwrites_existing_records(spark, tmp_path):
    write(spark, ROWS, tmp_path)
    assert read_records(spark, write(spark, [], tmp_path)).collect() == []
