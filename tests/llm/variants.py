"""Brute-force reference implementation that finds spelling variants at edit distance 1."""

from collections import Counter
from collections.abc import Collection, Iterable


def find_edit_neighbours(words: Collection[str]) -> dict[str, set[str]]:
    vocabulary = set(words)
    alphabet = set().union(*words)

    def generate_edits(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            prefix + char + suffix[skip:]
            for prefix, suffix in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }

    return {word: (generate_edits(word) & vocabulary) - {word} for word in words}


def build_variant_groups(
    tokens: Iterable[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(tokens).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = find_edit_neighbours(counts)
    top_neighbours = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]
