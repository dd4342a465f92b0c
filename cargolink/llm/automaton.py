"""A word-level generalized suffix automaton that tracks each substring's first document."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An index from every substring of the passages to the lowest document ID containing it.

    Construction takes linear time (Blumer et al., 1985). All strings in a state share the same end
    positions, so adding passages in ascending ID order means a state's first document is known
    when the state is created.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        self._edges: list[dict] = [{}]
        self._link = [-1]
        self._depth = [0]
        self._first = [0]
        for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
            self._add(doc_id, words)

    def matching_statistics(self, words: Iterable[Hashable], before: int) -> list[int]:
        """Return the longest match length ending at each word, for document IDs < ``before``."""
        edges = self._edges
        link = self._link
        depth = self._depth
        first_doc = self._first
        lengths, state, length = [], 0, 0
        for word in words:
            while True:
                target = edges[state].get(word)
                if target and first_doc[target] < before:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = depth[state]
            lengths.append(length)
        return lengths

    def _add(self, doc_id: int, words: Sequence[Hashable]) -> None:
        edges = self._edges
        link = self._link
        depth = self._depth
        last_state = 0
        for word in words:
            if word in edges[last_state]:
                last_state = self._exact_target(last_state, word)
                continue
            state, new_state = last_state, len(edges)
            edges.append({})
            link.append(0)
            depth.append(depth[last_state] + 1)
            self._first.append(doc_id)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = new_state
                state = link[state]
            if state >= 0:
                link[new_state] = self._exact_target(state, word)
            last_state = new_state

    def _exact_target(self, state: int, word: Hashable) -> int:
        """Return the state whose longest string is that of ``state`` followed by ``word``.

        Clones the transition's target if no such state exists yet.
        """
        edges = self._edges
        link = self._link
        depth = self._depth
        target = edges[state][word]
        if depth[target] == depth[state] + 1:
            return target
        clone = len(edges)
        edges.append(edges[target].copy())
        link.append(link[target])
        depth.append(depth[state] + 1)
        self._first.append(self._first[target])
        link[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = link[state]
        return clone


def find_maximal_spans(
    lengths: Sequence[int], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the bounds of matches of at least ``min_length`` that the next word doesn't extend."""
    for end, (length, next_length) in enumerate(zip(lengths, [*lengths[1:], 0]), 1):
        if length >= min_length and next_length <= length:
            yield end - length, end
