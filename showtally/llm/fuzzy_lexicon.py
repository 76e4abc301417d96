"""Fuzzy matching of words against a lexicon of terms.

Terms are stored in a trie. Each automaton state is a set of trie nodes, each paired with the edit
distance from the input read so far to the node's prefix. This is the intersection of the word's
Levenshtein automaton with the trie (Schulz and Mihov, "Fast string correction with Levenshtein
automata", 2002). States and transitions are built lazily and cached, after which each character
costs one lookup regardless of the number of terms.
"""

from collections.abc import Sequence

_MAX_STATES = 100_000
_DEAD_STATE = 0


def max_edit_distance(term: str) -> int:
    """Return the term's edit limit: 0 for short terms, whose near matches are mostly real words."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """Fuzzy matcher for `terms`. Transposing two adjacent characters counts as one edit."""

    def __init__(self, terms: Sequence[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._ending: dict[int, tuple[int, int]] = {}
        for term_index, term in enumerate(terms):
            path = [0]
            for char in term:
                path.append(
                    self._children[path[-1]].setdefault(char, len(self._children))
                )
                if path[-1] == len(self._children):
                    self._children.append({})
                    self._budget.append(0)
            for node in path:
                self._budget[node] = max(self._budget[node], max_edit_distance(term))
            self._ending[path[-1]] = term_index, max_edit_distance(term)
        self._forget_states()

    def match(self, word: str) -> tuple[int, int] | None:
        """Return (edit distance, term index) for the closest term within its edit limit, or None.

        Ties are broken by the lowest term index.
        """
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            transitions = self._transitions[state]
            if char not in transitions:
                transitions[char] = self._step(self._states[state], char)
            state = transitions[char]
            if state == _DEAD_STATE:
                break
        return self._matches[state]

    def _forget_states(self) -> None:
        self._numbers, self._states, self._transitions, self._matches = {}, [], [], []
        self._state([], set())
        self._start = self._state([(0, 0)], set())

    def _step(self, state: tuple[tuple, tuple], char: str) -> int:
        positions, pending_transpositions = state
        reached = [
            (node, edits)
            for node, edits, expected in pending_transpositions
            if expected == char
        ]
        transpositions = set()
        for node, edits in positions:
            if char in self._children[node]:
                reached.append((self._children[node][char], edits))
            if edits < self._budget[node]:
                reached.append((node, edits + 1))
                for edge_char, child in self._children[node].items():
                    reached.append((child, edits + 1))
                    if char in self._children[child]:
                        transpositions.add(
                            (self._children[child][char], edits + 1, edge_char)
                        )
        return self._state(reached, transpositions)

    def _state(self, reached: list[tuple[int, int]], transpositions: set) -> int:
        """Get or create the state id, including nodes reachable by deleting term characters."""
        min_edits = {}
        while reached:
            node, edits = reached.pop()
            if edits <= self._budget[node] and edits < min_edits.get(node, edits + 1):
                min_edits[node] = edits
                if edits < self._budget[node]:
                    reached += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(sorted(min_edits.items())), tuple(sorted(transpositions))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._transitions.append({})
            terminals = (
                (min_edits[node], *self._ending[node])
                for node in min_edits
                if node in self._ending
            )
            matches = (
                (edits, term_index)
                for edits, term_index, limit in terminals
                if edits <= limit
            )
            self._matches.append(min(matches, default=None))
        return self._numbers[state]
