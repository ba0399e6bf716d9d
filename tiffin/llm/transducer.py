"""A minimal acyclic transducer from byte strings to lists of ids, stored as flat arrays.

Ids are emitted as soon as the input prefix determines them, and equivalent states are merged, so
words share both prefixes and suffixes (Mihov and Maurel, "Direct construction of minimal acyclic
subsequential transducers", 2001). The file needs no deserialisation, so all workers on a machine
can memory-map the same pages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from tiffin.llm import arrays

# An arc's label is either a byte value or the end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = 257

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialise a transducer that maps each word to its ids.

    The output is a sequence of 64-bit integers: the start state, the number of arcs, the sorted
    (state, label) arc keys, the arc targets, the arc output offsets, and the output ids.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        """Return the state for entries that share their first `depth` bytes and `n_emitted` ids."""
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            group = list(group)
            common_ids = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            target = (
                0
                if label == _END_LABEL
                else build_state(group, depth + 1, len(common_ids))
            )
            arcs.append((label, target, common_ids[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    # Include the empty word, with no ids, to guarantee at least one arc.
    entries = sorted(
        ((*word, _END_LABEL), tuple(ids)) for word, ids in {b"": (), **lexicon}.items()
    )
    start = build_state(entries, 0, 0)
    keys, targets, outputs = zip(
        *(
            (state * _NUM_LABELS + label, target, ids)
            for arcs, state in states.items()
            for label, target, ids in arcs
        )
    )
    offsets = arrays.lengths_to_offsets([len(ids) for ids in outputs])
    parts = [
        (start, len(keys)),
        keys,
        targets,
        offsets,
        [i for ids in outputs for i in ids],
    ]
    return b"".join(np.array(part, "<i8").tobytes() for part in parts)


class Transducer:
    """A compiled transducer, memory-mapped from a local file."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, "<i8", mode="r"))
        self._start, n_arcs = buffer[:2]
        self._keys, self._targets, self._offsets, self._ids = np.split(
            buffer[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )

    @property
    def state_count(self) -> int:
        return int(self._start) + 1

    def translate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of words, returning the accepted words' ids and each id's word index."""
        labels = np.insert(data.astype(np.int64), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(labels), -1)
        cursors = offsets[:-1]
        states = np.full(len(cursors), self._start)
        while len(cursors):
            arcs, found = arrays.search_sorted_keys(
                self._keys, states * _NUM_LABELS + labels[cursors]
            )
            matched_arcs[cursors[found]] = arcs[found]
            active = found & (labels[cursors] != _END_LABEL)
            cursors = cursors[active] + 1
            states = self._targets[arcs[active]]

        word_indices = arrays.offsets_to_parent_indices(offsets)
        accepted = (matched_arcs[offsets[1:] - 1] >= 0)[word_indices]
        arcs = matched_arcs[accepted]
        counts = self._offsets[arcs + 1] - self._offsets[arcs]
        ids = self._ids[arrays.concat_ranges(self._offsets[arcs], counts)]
        return ids, np.repeat(word_indices[accepted], counts)
