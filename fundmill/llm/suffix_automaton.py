"""A generalised suffix automaton (Blumer et al., 1987), which accepts every substring of its input sequences."""

from array import array
from collections.abc import Collection, Iterable, Iterator, Sequence

ROOT = 0
NO_STATE = -1

# There are at most three transitions per symbol, so the transition table never fills up.
SLOTS_PER_SYMBOL = 4


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions. There are at most two states per symbol.

    A state's longest substring has `lengths[state]` symbols. The others are its suffixes, down to one symbol longer
    than the longest substring of the suffix link `links[state]`.

    All data is stored in flat arrays of 32-bit integers, even during construction, using at most 88 bytes per symbol.
    Transitions share one hash table with linear probing. Each state's transitions form a linked list for cloning.
    """

    def __init__(self, sequences: Collection[Sequence[int]]):
        slots = SLOTS_PER_SYMBOL * sum(map(len, sequences)) + 1
        self._sources, self._symbols, self._targets, self._earlier = (
            array("i", [NO_STATE]) * slots for _ in range(4)
        )
        self.lengths = array("i", [0])
        self.links = array("i", [NO_STATE])
        self._last_move = array("i", [NO_STATE])
        for sequence in sequences:
            state = ROOT
            for symbol in map(int, sequence):
                state = self._extend(state, symbol)

    def __len__(self) -> int:
        return len(self.lengths)

    def _slot(self, state: int, symbol: int) -> int:
        """Return the slot of the transition from `state` on `symbol`, or the free slot where it would be inserted."""
        sources = self._sources
        slot = hash((state, symbol)) % len(sources)
        while sources[slot] != NO_STATE and (
            sources[slot] != state or self._symbols[slot] != symbol
        ):
            slot = (slot + 1) % len(sources)
        return slot

    def _add_move(self, state: int, symbol: int, target: int) -> bool:
        """Add a transition unless `state` already has one on `symbol`. Return whether it was added."""
        slot = self._slot(state, symbol)
        if self._sources[slot] != NO_STATE:
            return False
        self._sources[slot], self._symbols[slot], self._targets[slot] = (
            state,
            symbol,
            target,
        )
        self._earlier[slot], self._last_move[state] = self._last_move[state], slot
        return True

    def _add_state(self, length: int, link: int) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self._last_move.append(NO_STATE)
        return len(self) - 1

    def _split(self, state: int, length: int) -> int:
        """Clone `state` and its transitions, moving its substrings of up to `length` symbols to the clone."""
        clone = self.links[state] = self._add_state(length, self.links[state])
        slot = self._last_move[state]
        while slot != NO_STATE:
            self._add_move(clone, self._symbols[slot], self._targets[slot])
            slot = self._earlier[slot]
        return clone

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of `state` followed by `symbol`, cloning if necessary."""
        target = self._targets[self._slot(state, symbol)]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._split(target, length)
        while (
            state != NO_STATE
            and self._targets[slot := self._slot(state, symbol)] == target
        ):
            self._targets[slot] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, symbol: int) -> int:
        if self._targets[self._slot(state, symbol)] != NO_STATE:
            return self._exact_successor(state, symbol)
        new_state = self._add_state(self.lengths[state] + 1, ROOT)
        while state != NO_STATE and self._add_move(state, symbol, new_state):
            state = self.links[state]
        if state != NO_STATE:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def longest_matches(
        self, symbols: Iterable[int], at_most: float = float("inf")
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol, capped at `at_most`."""
        find_slot = self._slot
        targets = self._targets
        lengths = self.lengths
        links = self.links
        state, length = ROOT, 0
        for symbol in symbols:
            while (
                target := targets[find_slot(state, symbol)]
            ) == NO_STATE and state != ROOT:
                state = links[state]
                length = lengths[state]
            if target != NO_STATE:
                state, length = target, length + 1
            if length > at_most:
                length -= 1
                if length == lengths[links[state]]:
                    state = links[state]
            yield state, length
