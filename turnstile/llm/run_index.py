"""A run-compressed Burrows-Wheeler index that finds repeats inside a text.

Suffixes in alphabetical order, each written as the character before it, form the
Burrows-Wheeler transform. Repetitive texts have few, long runs in it. The index
keeps only where runs begin and end, with the text positions there. That is
enough for the matching statistics of the whole text against itself: going
through the text, the longest repeat shrinks by one character a step until the
next sampled position.
"""

from __future__ import annotations

import numpy as np

# Characters are bytes plus two; zero stands behind the end of the text.
GAP = 1


def join_pieces(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces as one array of characters, a gap behind each, and their start positions."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    text = np.full(int(sizes.sum()) + len(pieces), GAP, np.uint16)
    inside = np.ones(len(text), bool)
    inside[starts + sizes] = False
    text[inside] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint16) + 2
    return text, starts


def _packed(text: np.ndarray) -> np.ndarray:
    """Seven characters from each position on, as one number."""
    padded = np.concatenate([text, np.zeros(7, np.uint16)]).astype(np.uint64)
    number = np.zeros(len(text), np.uint64)
    for i in range(7):
        number = (number << np.uint64(9)) | padded[i : i + len(text)]
    return number


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    key, length = _packed(text), 7
    order = np.argsort(key)
    ranks = np.empty(len(text), np.int64)
    changed = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    ranks[order] = np.maximum.accumulate(np.where(changed, np.arange(len(order)), 0))
    # The places in ``order`` whose suffixes equal a neighbour so far.
    tied = np.flatnonzero(~(changed & np.concatenate([changed[1:], [True]])))
    while len(tied):
        after = order[tied] + length
        following = np.where(after < len(text), ranks[np.minimum(after, len(text) - 1)] + 1, 0)
        # Equal suffixes lie together, so sorting by rank first keeps each in its group's places.
        finer = ranks[order[tied]] * (len(text) + 1) + following
        sorting = np.argsort(finer)
        order[tied] = order[tied][sorting]
        finer = finer[sorting]
        new = np.concatenate([[True], finer[1:] != finer[:-1]])
        ranks[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        # Only suffixes that still equal a neighbour go on.
        tied = tied[~(new & np.concatenate([new[1:], [True]]))]
        length *= 2
    return order


class RunIndex:
    """Text positions at both ends of every run, with the repeat that starts there."""

    def __init__(self, text: np.ndarray):
        self.text = text
        order = suffix_order(text)
        before = np.where(order > 0, text[order - 1], 0)
        new = np.flatnonzero(before[1:] != before[:-1]) + 1
        # The first suffix of a run is compared with the one ahead, the last with the one behind.
        self.heads = self._sampled(order[new], order[new - 1])
        self.tails = self._sampled(order[new - 1], order[new])

    def _sampled(self, positions: np.ndarray, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.zeros(len(positions), np.int64)
        padded = _packed(np.concatenate([self.text, np.zeros(8, np.uint16)]))
        going = np.arange(len(positions))
        limit = len(self.text)
        while len(going):
            a, b = positions[going] + lengths[going], neighbours[going] + lengths[going]
            same = (np.maximum(a, b) + 7 <= limit) & (padded[np.minimum(a, limit)] == padded[np.minimum(b, limit)])
            going = going[same]
            lengths[going] += 7
        for _ in range(6):
            a, b = positions + lengths, neighbours + lengths
            inside = np.maximum(a, b) < limit
            lengths += inside & (self.text[np.minimum(a, limit - 1)] == self.text[np.minimum(b, limit - 1)])
        return positions, lengths

    def repeated(self, length: int) -> np.ndarray:
        """For each position, whether a string of ``length`` starts there and elsewhere too."""
        steps = np.zeros(len(self.text) + 1, np.int64)
        for positions, lengths in (self.heads, self.tails):
            long = lengths >= length
            np.add.at(steps, positions[long], 1)
            np.add.at(steps, positions[long] + lengths[long] - length + 1, -1)
        starts = np.cumsum(steps[:-1]) > 0
        # A string must not reach over a gap.
        gaps = np.concatenate([[0], np.cumsum(self.text == GAP)])
        ends = np.minimum(np.arange(len(self.text)) + length, len(self.text))
        return starts & (gaps[ends] == gaps[:-1]) & (np.arange(len(self.text)) + length <= len(self.text))
