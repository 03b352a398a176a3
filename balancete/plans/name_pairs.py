"""Comparing two sets of name forms by the letter groups that they share.

A form's letter groups are all three neighbouring characters of it, a blank before and after included. The similarity
of two forms is twice the number of groups they share over the sum of their numbers of groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Columns of the matrix that bounds the number of shared groups. Groups beyond that number share a column.
COLUMNS = 256
#: Forms compared at once with the whole other side, and pairs counted exactly at once.
ROWS, PAIRS = 512, 1 << 17


class LetterGroups:
    """The distinct letter groups of each of some forms."""

    def __init__(self, forms: list[str]):
        padded = [f" {f} " for f in forms]
        points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.int64)
        row = np.repeat(np.arange(len(forms)), [len(p) for p in padded])
        whole = row[:-2] == row[2:]
        _, group, often = np.unique((points[:-2] << 42 | points[1:-1] << 21 | points[2:])[whole], return_inverse=True, return_counts=True)
        group = np.argsort(np.argsort(-often, kind="stable"))[group]  # frequent ones first, each with its own column
        self.known = len(often)
        self.keys = np.unique(row[:-2][whole] * self.known + group)
        self.rows, self.groups = np.divmod(self.keys, self.known)
        self.sizes = np.bincount(self.rows, minlength=len(forms))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def matrix(self) -> np.ndarray:
        """Groups of each form by column; the product of two rows is at least the number of groups they share."""
        cells = np.bincount(self.rows * COLUMNS + self.groups % COLUMNS, minlength=len(self.sizes) * COLUMNS)
        return cells.reshape(-1, COLUMNS).astype(np.float32)

    def similarity(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The similarity of each form in `a` with the one beside it in `b`."""
        found = [np.zeros(0)]
        for k in range(0, len(a), PAIRS):
            i, j = a[k : k + PAIRS], b[k : k + PAIRS]
            sizes = self.sizes[i]
            begins = np.cumsum(sizes) - sizes
            own = np.arange(sizes.sum()) + np.repeat(self.starts[i] - begins, sizes)
            sought = np.repeat(j, sizes) * self.known + self.groups[own]
            at = np.minimum(np.searchsorted(self.keys, sought), len(self.keys) - 1)
            shared = np.add.reduceat(self.keys[at] == sought, begins, dtype=np.int64)
            found.append(2 * shared / (sizes + self.sizes[j]))
        return np.concatenate(found)


def near_pairs(left: pa.Array, right: pa.Array, threshold: float, closest: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places in `left` and `right` of the pairs that reach the threshold, with their similarity.

    With `closest`, a form of the left side has only its most similar partners.
    """
    if not len(left) or not len(right):
        return
    groups, n = LetterGroups(left.to_pylist() + right.to_pylist()), len(left)
    matrix, sizes = groups.matrix(), groups.sizes.astype(np.float32)
    for begin in range(0, n, ROWS):
        rows = np.arange(begin, min(begin + ROWS, n))
        most = matrix[rows] @ matrix[n:].T
        most /= (sizes[rows, None] + sizes[n:]) / 2
        least = np.full(len(rows), threshold)
        if closest:
            least = np.maximum(least, groups.similarity(rows, n + most.argmax(1)))
        # single precision may fall short of the bound by a few millionths
        i, j = np.nonzero(most >= (least * (1 - 1e-4)).astype(np.float32)[:, None])
        similarity = groups.similarity(rows[i], n + j)
        if closest:
            np.maximum.at(least, i, similarity)
        keep = similarity >= least[i]
        yield rows[i[keep]], j[keep], similarity[keep]
