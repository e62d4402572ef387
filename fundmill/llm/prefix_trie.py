"""Byte-pair encode a batch of words in a single depth-first traversal of their trie.

Any prefix of a token sequence is itself the encoding of its bytes (Berglund and van der Merwe, 2023). Each trie node
therefore needs only the last token of its prefix: the unique token that ends at the node and can follow the last token
of the node where it starts. Each prefix is encoded once, in linear time, regardless of how many words share it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from fundmill.llm.byte_level import Vocabulary
from fundmill.llm.ragged import Ragged, sizes_to_bounds, ranges

NO_TOKEN = -1

# The (rank, left, right) entry for single-byte tokens, which precede all merges and have no children.
UNMERGED = (-1, NO_TOKEN, NO_TOKEN)

CACHED_PAIRS, CACHED_STEPS = 2**17, 2**16


@dataclass(frozen=True)
class Trie:
    """A trie in depth-first order. `depths[i]` is the common prefix length of word `i` and the previous word."""

    words: list[bytes]
    depths: list[int]

    @classmethod
    def of(cls, distinct_words: list[bytes]) -> "Trie":
        words = sorted(distinct_words)
        word_bytes = Ragged.from_arrow(pa.array([b"", *words]))
        min_lengths = np.minimum(word_bytes.sizes[:-1], word_bytes.sizes[1:])
        previous, current = (
            word_bytes.values[ranges(starts, min_lengths)]
            for starts in (word_bytes.bounds[:-2], word_bytes.bounds[1:-1])
        )
        mismatch_positions = np.where(
            previous == current,
            np.repeat(min_lengths, min_lengths),
            ranges(0, min_lengths),
        )
        return cls(
            words,
            Ragged(mismatch_positions, sizes_to_bounds(min_lengths))
            .reduce(np.minimum)
            .tolist(),
        )


class TrieEncoder:
    """BPE encoder that uses a vocabulary's merge rules to determine which tokens can be adjacent."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self._tokens = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        if len(self._tokens) < 256:
            raise ValueError("The vocabulary lacks a token for some byte")
        self._origins = dict.fromkeys([NO_TOKEN, *self._tokens.values()], UNMERGED)
        self._ranks: dict[tuple[int, int], int] = {}
        unresolved_merges = []
        for rank, (left, right) in enumerate(vocabulary.merges):
            if left not in self._tokens or right not in self._tokens:
                unresolved_merges.append((left, right))
            # A merge whose parts can never be adjacent is unreachable, so its token is skipped.
            elif self._stay_apart(ids[left], ids[right]):
                self._tokens[left + right] = ids[left + right]
                self._origins[ids[left + right]] = (rank, ids[left], ids[right])
                self._ranks[ids[left], ids[right]] = rank
        if any(
            left in self._tokens and right in self._tokens
            for left, right in unresolved_merges
        ):
            raise ValueError(
                "The vocabulary has a merge that comes before the merge of one of its parts"
            )
        self._beginnings = {
            token[:size] for token in self._tokens for size in range(1, len(token) + 1)
        }
        self._can_follow = lru_cache(CACHED_PAIRS)(self._stay_apart)
        self._step = lru_cache(CACHED_STEPS)(self._read_byte)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same two tokens.

        Undoes their merges in reverse rank order, checking that no pair spanning the token boundary would have merged
        before the merge just undone. Ties between identical pairs go to the leftmost.
        """
        min_rank = math.inf
        while self._ranks.get((left, right), min_rank) >= min_rank:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, min_rank = left_suffix, left_rank
            elif right_rank >= 0:
                right, min_rank = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _read_byte(
        self, partial_match: bytes, byte: int
    ) -> tuple[bytes, tuple[tuple[int, int], ...]]:
        """Extend a partial match by one byte.

        Returns the longest suffix that is a prefix of some token, and the id and size of each token ending at `byte`.
        """
        partial_match += bytes([byte])
        while partial_match not in self._beginnings:
            partial_match = partial_match[1:]
        suffixes = (partial_match[start:] for start in range(len(partial_match)))
        return partial_match, tuple(
            (self._tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        )

    def walk(self, trie: Trie) -> Iterator[list[int]]:
        """Yield the token ids of each word in the trie."""
        step, can_follow = self._step, self._can_follow
        # One entry per node from the root down: (last token, node where that token starts, partial match).
        path: list[tuple] = [(NO_TOKEN, None, b"")]
        for word, depth in zip(trie.words, trie.depths):
            del path[depth + 1 :]
            partial_match = path[-1][2]
            for byte in word[depth:]:
                partial_match, candidates = step(partial_match, byte)
                for token, size in candidates:
                    if size == 1 or can_follow(path[-size][0], token):
                        path.append((token, path[-size], partial_match))
                        break
            ids, (token, prev_node, _) = [], path[-1]
            while prev_node:
                ids.append(token)
                token, prev_node, _ = prev_node
            yield ids[::-1]
