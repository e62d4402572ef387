import hashlib
import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from fundmill.llm.bpe import Codec, decode_ids, encode_texts
from fundmill.llm.byte_level import Vocabulary
from fundmill.llm.prefix_trie import Trie, TrieEncoder
from fundmill.llm.queries import RECORDS_TOKENIZER, ROUND_TRIP_TOKENIZER, bpe_round_trip
from fundmill.llm.tokens import tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sample_rows, table

# Inputs that exercise the pre-tokenization rules: whitespace, contractions, special tokens and every character class.
FRAGMENTS = [
    *" \n\t\x1c\x85 　'stremlvdSa1²٣.!é中😀́\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def vocabulary_file() -> str:
    return tokenizer_path(ROUND_TRIP_TOKENIZER)


@pytest.fixture(scope="module")
def library(vocabulary_file) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file)


@pytest.fixture(scope="module")
def codec(vocabulary_file) -> Codec:
    return Codec(Vocabulary.from_file(vocabulary_file))


def encode_to_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def small_tokenizer(path, merges: list[tuple[str, str]]) -> Tokenizer:
    tokens = dict.fromkeys(
        [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    )
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    tokenizer.save(str(path))
    return tokenizer


def test_sample_digests_match_reference_tokenizer(spark, sample_folder, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(*sample_rows(sample_folder, "documents"))
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(
            doc_ids, encode_to_ids(library, [text or "" for text in texts])
        )
    ]
    assert sorted(map(tuple, bpe_round_trip(spark, sample_folder).collect())) == sorted(
        expected
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_arbitrary_texts_match_reference_encoding_and_round_trip(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == encode_to_ids(library, texts)
    assert codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_ties_and_unreachable_tokens(tmp_path, seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    tokenizer = small_tokenizer(tmp_path / "small.json", merges)
    words = ["".join(rng.choices("ab", k=rng.randrange(20))) for _ in range(500)]
    codec = Codec(Vocabulary.from_file(tmp_path / "small.json"))
    assert codec.encode(pa.array(words)).to_pylist() == encode_to_ids(tokenizer, words)


def test_shared_prefix_is_encoded_once(vocabulary_file):
    words = [b"interest", b"interested", b"interesting", b"internal", b"in", b"out"]
    trie = Trie.of(words)
    encoder = TrieEncoder(Vocabulary.from_file(vocabulary_file))
    assert len(list(encoder.walk(trie))) == len(words)
    cache_info = encoder._step.cache_info()
    assert cache_info.hits + cache_info.misses == len(
        {word[: i + 1] for word in words for i in range(len(word))}
    )


def test_edge_case_rows_round_trip(spark, vocabulary_file, library):
    rows = [
        (doc_id, text or "")
        for doc_id, text in [
            *EDGE_CASE_DOCUMENTS,
            (10, "ab" * 100_000),
            (11, " " * 5_000),
        ]
    ]
    encoded_df = encode_texts(
        documents(spark, [*EDGE_CASE_DOCUMENTS, *rows[-2:]]), vocabulary_file
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(tuple, encode_to_ids(library, [text for _, text in rows])),
    )
    assert Counter(
        (doc_id, tuple(ids)) for doc_id, ids in encoded_df.collect()
    ) == Counter(expected)
    assert Counter(
        map(tuple, decode_ids(encoded_df, vocabulary_file).collect())
    ) == Counter(rows)


@pytest.mark.parametrize("skip", [False, True])
def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary_file, library, skip
):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(256), 262, 50256, 50257, 10**6], k=i % 9)
        for i in range(500)
    ] + [[50256]]
    ids_df = table(
        spark,
        [*enumerate(id_lists), (-1, None), (-2, [None, -7, 2**40, 64])],
        "doc_id long, ids array<long>",
    )
    expected = {
        doc_id: library.decode(ids, skip_special_tokens=skip)
        for doc_id, ids in enumerate(id_lists)
    }
    assert dict(decode_ids(ids_df, vocabulary_file, skip).collect()) == expected | {
        -1: "",
        -2: "a",
    }


def test_empty_table(spark, vocabulary_file):
    assert (
        decode_ids(
            encode_texts(documents(spark, []), vocabulary_file), vocabulary_file
        ).collect()
        == []
    )


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="no plain byte-level"):
        Vocabulary.from_file(tokenizer_path(RECORDS_TOKENIZER))
    small_tokenizer(tmp_path / "unordered.json", [("ab", "c"), ("a", "b")])
    with pytest.raises(ValueError, match="comes before"):
        TrieEncoder(Vocabulary.from_file(tmp_path / "unordered.json"))


def test_loads_merges_in_legacy_string_format(tmp_path):
    config = json.loads(small_tokenizer(tmp_path / "small.json", [("Ġ", "a")]).to_str())
    config["model"]["merges"] = ["Ġ a"]
    (tmp_path / "older.json").write_text(json.dumps(config))
    assert Vocabulary.from_file(tmp_path / "older.json").merges == [(b" ", b"a")]
