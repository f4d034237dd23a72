"""Trees of balls over sparse vectors, for exact search by inner product.

Each ball has a centre and a radius that covers its vectors. No vector in it can have a
larger product with a query than the centre's plus the query's length times the radius, so a
search that opens the most promising ball first can stop as soon as that bound lies below
what it has found. Texts lie far apart in all the words that a query doesn't ask for, so a
single radius says little: columns are divided into groups, and a ball has a radius in each.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

#: Rounding errors of the sums below stay under this share of the terms' size.
_SLACK = 1e-11


@dataclass
class SparseRows:
    """Rows of sparse vectors, none of them empty: row i has the entries from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.starts)[rows]
        starts = np.zeros(len(rows) + 1, np.int64)
        np.cumsum(sizes, out=starts[1:])
        entries = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return SparseRows(starts, self.columns[entries], self.values[entries])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """The product of each row with a dense vector, in the precision of both."""
        return np.add.reduceat(self.values * dense[self.columns], self.starts[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        out = np.zeros(width)
        entries = slice(self.starts[row], self.starts[row + 1])
        out[self.columns[entries]] = self.values[entries]
        return out


class BallTree:
    """Splits ``rows``, whose columns below ``width`` are in order, until a leaf has ``leaf_rows``."""

    def __init__(self, rows: SparseRows, width: int, leaf_rows: int = 16, groups: int = 4096):
        self._groups = np.arange(width) * min(groups, width) // width
        self._group_starts = np.flatnonzero(np.diff(self._groups, prepend=-1))
        centres, radii = [], []
        self.children: list[list[int]] = []
        self.leaves: dict[int, tuple[np.ndarray, SparseRows]] = {}
        real = SparseRows(rows.starts, rows.columns, rows.values.astype(float))
        waiting = [(np.arange(len(rows)), real, None)]
        while waiting:
            places, part, siblings = waiting.pop()
            node = len(centres)
            if siblings is not None:
                siblings.append(node)
            centre = np.bincount(part.columns, part.values, width) / len(part)
            centres.append(centre)
            radii.append(self._radii(part, centre))
            self.children.append([])
            if len(part) <= leaf_rows:
                self.leaves[node] = places, rows.take(places)
            else:
                waiting += [(places[half], part.take(half), self.children[node]) for half in self._halves(part, centre)]
        self._centres, self._reach = np.array(centres), np.array(radii)

    def _radii(self, part: SparseRows, centre: np.ndarray) -> np.ndarray:
        """The largest distance from ``centre`` to a row of ``part``, within each group of columns."""
        own = np.add.reduceat(centre**2, self._group_starts)
        groups = self._groups[part.columns]
        changes = np.diff(groups, prepend=-1) != 0
        changes[part.starts[:-1]] = True
        runs = np.flatnonzero(changes)
        squares = np.add.reduceat(part.values**2, runs)
        distances = own[groups[runs]] + squares - 2 * np.add.reduceat(part.values * centre[part.columns], runs)
        most = own.copy()  # of a row without entries in the group
        np.maximum.at(most, groups[runs], distances + _SLACK * (squares + own[groups[runs]]))
        return np.sqrt(np.maximum(most, 0))

    def _halves(self, part: SparseRows, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Equal halves of ``part``, divided between two rows that lie far apart."""
        squares = np.add.reduceat(part.values**2, part.starts[:-1])
        first = part.dense(int((squares - 2 * part.times(centre)).argmax()), len(centre))
        second = part.dense(int((squares - 2 * part.times(first)).argmax()), len(centre))
        order = np.argsort(part.times(first - second), kind="stable")
        return order[: len(part) // 2], order[len(part) // 2 :]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query (none with a negative entry) and ball, a number that no product in the ball exceeds."""
        queries = queries.astype(float)
        lengths = np.sqrt(np.add.reduceat(queries**2, self._group_starts, axis=1))
        return (queries @ self._centres.T + lengths @ self._reach.T) * (1 + _SLACK) + 1

    def search(self, query: np.ndarray, bounds: np.ndarray, keys: np.ndarray, best: tuple[np.ndarray, np.ndarray],
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` largest positive products, ties by key, among ``best`` and the rows of this tree.

        ``query`` holds whole numbers, ``bounds`` its row of ``bounds()`` and ``keys`` a key for
        each row. ``best`` and the result are (products, keys), the largest first.
        """
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heappop(waiting)
            # Balls that could only tie must be opened too, as a smaller key wins.
            least = best[0][-1] if len(best[0]) == k else 1
            if -bound < least:
                break
            for child in self.children[node]:
                heappush(waiting, (-bounds[child], child))
            if node not in self.leaves:
                continue
            places, rows = self.leaves[node]
            products = rows.times(query)
            good = np.flatnonzero(products >= least)
            if len(good):
                products, found = np.append(best[0], products[good]), np.append(best[1], keys[places[good]])
                order = np.lexsort((found, -products))[:k]
                best = products[order], found[order]
        return best
