"""A minimal acyclic finite-state transducer from words to token ids, in a memory-mapped file.

Each id is emitted on the earliest arc that determines it, and states with identical arcs are
merged, so words share both prefixes and suffixes (Mihov and Maurel, "Direct construction of
minimal acyclic subsequential transducers", 2000).

The file holds 64-bit integers: the number of arcs, the start state, each arc's state and byte in
ascending order, each arc's target, the offsets of the arcs' outputs, and the outputs.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from showtally.llm.ragged import from_binary, lengths_to_offsets, take

MAX_WORD_BYTES = 64

# End-of-word sentinel, so any remaining ids are emitted on an arc too. Never occurs in UTF-8.
_WORD_END = 0xFF
_INT_DTYPE = np.dtype("<i8")


def compile_transducer(entries: Iterable[tuple[str, Sequence[int]]]) -> bytes:
    """Compile (word, ids) entries to bytes. Words must be distinct and within `MAX_WORD_BYTES`."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        subtree_entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for byte, group in groupby(subtree_entries, lambda entry: entry[0][depth]):
            group = list(group)
            output_prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = (
                0
                if byte == _WORD_END
                else build_state(group, depth + 1, len(output_prefix))
            )
            arcs.append((byte, target, output_prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    terminated_entries = sorted(
        (word.encode() + bytes([_WORD_END]), tuple(ids)) for word, ids in entries
    )
    start_state = build_state(terminated_entries, 0, 0)
    labels = [
        state << 8 | byte for arcs, state in states.items() for byte, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs])
    flat_outputs = [token for output in outputs for token in output]
    sections = ([len(labels), start_state], labels, targets, offsets, flat_outputs)
    return b"".join(np.array(section, _INT_DTYPE).tobytes() for section in sections)


class Transducer:
    """A memory-mapped transducer. Workers on a machine share its pages and need not parse it."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _INT_DTYPE, "r"))
        self.arc_count, self._start = data[:2]
        section_bounds = self.arc_count * np.array([1, 2, 3]) + [0, 0, 1]
        self._labels, self._targets, self._offsets, self._outputs = np.split(
            data[2:], section_bounds
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the known words, along with their token ids and offsets.

        The traversal is vectorized: each iteration advances all active words by one byte.
        """
        data, offsets = from_binary(words)
        data = np.insert(data, offsets[1:], _WORD_END)
        lengths = np.diff(offsets) + 1
        is_known = np.zeros(len(words), bool)
        traversed_arcs = np.zeros(len(data), np.int64)
        active = np.arange(len(words) if self.arc_count else 0)
        position = lengths_to_offsets(lengths)[active]
        state = self._start
        while len(active):
            label = state << 8 | data[position]
            arc = np.minimum(np.searchsorted(self._labels, label), self.arc_count - 1)
            has_arc = self._labels[arc] == label
            at_end = data[position] == _WORD_END
            traversed_arcs[position] = arc
            is_known[active[has_arc & at_end]] = True
            can_advance = has_arc & ~at_end
            active = active[can_advance]
            position = position[can_advance] + 1
            state = self._targets[arc[can_advance]]
        ids, arc_offsets = take(
            self._outputs, self._offsets, traversed_arcs[np.repeat(is_known, lengths)]
        )
        return is_known, ids, arc_offsets[lengths_to_offsets(lengths[is_known])]
