"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2000).

Words share states for common prefixes and suffixes. Ids are emitted on the earliest arc that
determines them, which makes suffix sharing possible. The automaton is stored as one flat array of
32-bit integers, so it can be memory-mapped and searched without parsing.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from strandgate.llm.batches import sizes_to_offsets, ranges

_NUM_LABELS = 256
# End-of-word marker; this byte never occurs in UTF-8.
_END_LABEL = 0xFF
_INT_DTYPE = np.dtype("<i4")


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialise a transducer: root, arc count, then arc keys, targets and outputs."""
    state_ids: dict[tuple, int] = {(): 0}

    def build_state(suffixes: list[tuple[bytes, tuple]]) -> int:
        arcs = []
        for label, group in groupby(suffixes, key=lambda entry: entry[0][0]):
            group = list(group)
            output = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            remaining = [(word[1:], ids[len(output) :]) for word, ids in group]
            arcs.append(
                (label, output, 0 if label == _END_LABEL else build_state(remaining))
            )
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    root = build_state(
        sorted(
            (word + bytes([_END_LABEL]), tuple(ids)) for word, ids in entries.items()
        )
    )
    arcs = [
        (state, *arc)
        for outgoing_arcs, state in state_ids.items()
        for arc in outgoing_arcs
    ]
    sections = (
        [root, len(arcs)],
        [state * _NUM_LABELS + label for state, label, _, _ in arcs],
        [target for *_, target in arcs],
        sizes_to_offsets([len(output) for _, _, output, _ in arcs]),
        [token for _, _, output, _ in arcs for token in output],
    )
    return b"".join(np.array(section, _INT_DTYPE).tobytes() for section in sections)


class Lexicon:
    """A compiled transducer, memory-mapped so that all workers on a machine share it."""

    def __init__(self, path: str):
        mapped = np.asarray(np.memmap(path, _INT_DTYPE, "r"))
        self._root, num_arcs = mapped[:2]
        self._keys, self._targets, self._output_offsets, self._outputs = np.split(
            mapped[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    @property
    def state_count(self) -> int:
        """The number of states, derived from the root id because the root is registered last."""
        return int(self._root) + 1

    def look_up(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of words. Return the token ids of known words and each id's word index.

        Ids are in order within each word, but ids of different words are interleaved.
        """
        labels = np.insert(content, offsets[1:], _END_LABEL)
        word_idx = np.arange(len(offsets) - 1)
        pos = offsets[:-1] + word_idx
        state = np.full(len(word_idx), self._root, _INT_DTYPE)
        is_known = np.zeros(len(word_idx), bool)
        words_by_step = [word_idx[:0]]
        arcs_by_step = [word_idx[:0]]
        while len(word_idx) and len(self._keys):
            key = state * _NUM_LABELS + labels[pos]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            has_arc = self._keys[arc] == key
            word_idx = word_idx[has_arc]
            pos = pos[has_arc]
            arc = arc[has_arc]
            words_by_step.append(word_idx)
            arcs_by_step.append(arc)
            is_end = labels[pos] == _END_LABEL
            is_known[word_idx[is_end]] = True
            word_idx = word_idx[~is_end]
            pos = pos[~is_end] + 1
            state = self._targets[arc[~is_end]]
        word_idx = np.concatenate(words_by_step)
        arc = np.concatenate(arcs_by_step)
        word_idx, arc = word_idx[is_known[word_idx]], arc[is_known[word_idx]]
        starts = self._output_offsets[arc]
        sizes = self._output_offsets[arc + 1] - starts
        return self._outputs[ranges(starts, sizes)], np.repeat(word_idx, sizes)
