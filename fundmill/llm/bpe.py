"""Byte-level BPE encoding and decoding that exactly matches the `tokenizers` library.

Each task pre-tokenizes a block of texts, builds a trie of the distinct uncached words, and encodes them in one
traversal. There is no shuffle, and only the vocabulary is broadcast.
"""

from array import array
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.byte_level import Vocabulary, PreTokenizer
from fundmill.llm.frames import CachedBroadcast, doc_id, sanitized_text
from fundmill.llm.prefix_trie import Trie, TrieEncoder
from fundmill.llm.ragged import Ragged, sizes_to_bounds, chunk_by_bytes, chunk_by_size
from fundmill.tasks import Batches

# Larger blocks share more prefixes but use more memory.
BLOCK_BYTES = 2**21

# Each worker process caches the token ids of the first words it sees, which in practice include all frequent words.
MAX_CACHED_WORDS = 2**18
MAX_CACHED_WORD_BYTES = 64


def _list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


class Codec:
    """Encodes blocks of texts to token ids and decodes them. Lookup tables are built lazily in the calling process."""

    def __init__(self, vocabulary: Vocabulary, skip_special_tokens: bool = False):
        self._vocabulary = vocabulary
        self._skipped = vocabulary.special_ids if skip_special_tokens else frozenset()
        self._known = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in vocabulary.added.items()
        }

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(list(self._vocabulary.added))

    @cached_property
    def _encoder(self) -> TrieEncoder:
        return TrieEncoder(self._vocabulary)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        tokens = (*self._vocabulary.ids.items(), *self._vocabulary.added.items())
        id_to_token = {
            token_id: token
            for token, token_id in tokens
            if token_id not in self._skipped
        }
        return pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
        )

    def _encode_words(self, distinct_words: list[bytes]) -> pa.Array:
        cached = list(map(self._known.get, distinct_words))
        trie = Trie.of(
            [word for word, ids in zip(distinct_words, cached) if ids is None]
        )
        encoded = {
            word: array("i", ids).tobytes()
            for word, ids in zip(trie.words, self._encoder.walk(trie))
        }
        cacheable = (
            entry for entry in encoded.items() if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        self._known.update(
            islice(cacheable, max(MAX_CACHED_WORDS - len(self._known), 0))
        )
        return pa.array(
            [ids or encoded[word] for word, ids in zip(distinct_words, cached)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        content = Ragged.from_arrow(texts)
        words = self._splitter.words(content)
        dict_encoded = words.to_arrow().dictionary_encode()
        encodings = self._encode_words(np.asarray(dict_encoded.dictionary).tolist())
        ids = Ragged.from_arrow(encodings.take(dict_encoded.indices), "i4")
        bounds = ids.bounds[np.searchsorted(words.bounds, content.bounds)]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = np.minimum(
            pc.list_flatten(id_lists).fill_null(unknown_id).to_numpy().view(np.uint32),
            unknown_id,
        )
        tokens = Ragged.from_arrow(self._spellings.take(ids))
        texts = Ragged(
            tokens.values, tokens.bounds[sizes_to_bounds(_list_sizes(id_lists))]
        ).to_arrow()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def encode_texts(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each text, without truncating or inserting tokens.

    Special tokens in the text map to their own ids. `with_decoded` adds a `decoded` column in the same pass, for
    round-trip checks. Each input row yields one output row, including duplicates and rows with a null `doc_id`.
    Other columns are ignored. Null or empty texts have no ids, and runtime is linear even for very long texts or
    words. Empty input returns no rows.
    """
    codec = CachedBroadcast(
        docs.sparkSession, Codec(Vocabulary.from_file(tokenizer_file))
    )

    def encode_partition(batches: Batches) -> Batches:
        for block in (
            batch[rows]
            for batch in batches
            for rows in chunk_by_bytes(batch["text"], BLOCK_BYTES)
        ):
            ids = codec.value.encode(block["text"])
            decoded = {"decoded": codec.value.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids, **decoded})

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return docs.select(doc_id(), sanitized_text()).mapInArrow(encode_partition, schema)


def decode_ids(
    encoded: DataFrame, tokenizer_file: str, skip_special_tokens: bool = False
) -> DataFrame:
    """Return `doc_id` and the `text` decoded from each row's `ids`. Other columns are ignored, and duplicates are kept.

    Null lists are treated as empty, and null or unknown ids are skipped. Invalid UTF-8, such as at the end of a
    truncated sequence, is replaced with U+FFFD.
    """
    codec = CachedBroadcast(
        encoded.sparkSession,
        Codec(Vocabulary.from_file(tokenizer_file), skip_special_tokens),
    )

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for block in (
                batch[rows]
                for rows in chunk_by_size(_list_sizes(batch["ids"]), BLOCK_BYTES // 4)
            ):
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "text": codec.value.decode(block["ids"]),
                    }
                )

    id_lists = encoded.select(
        doc_id(), F.col("ids").try_cast("array<int>").alias("ids")
    )
    return id_lists.mapInArrow(decode_partition, "doc_id bigint, text string")
