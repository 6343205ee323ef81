"""Two equivalent exhaustive searches for a node's best split. They are the reference implementation for ``java/``.

Per-feature histograms are faster for many rows. With few rows most bins are empty, so scanning the rows sorted by each
feature is faster. Given left and right row counts ``l`` and ``r``, L2 penalty ``p``, left residual sum ``L`` and total
residual sum ``T``, the split with the highest score (``merit``) reduces the loss most. Ties are broken by the lowest
feature index, then the lowest threshold. The score is:

    (L - T (l + p) / (l + r + 2p))^2 / ((l + p) (r + p))
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from wickline.models.trees import BINS, BestSplits

# Process about this many rows at a time so that the working arrays fit in the CPU cache.
_CHUNK_ROWS = 4096


class BinnedRows:
    """In-memory training data for one task: ``bins`` indexed by (feature, row), and each row's model and residual."""

    def __init__(self, bins: np.ndarray, model: np.ndarray, residual: np.ndarray):
        self.bins = bins
        self.model = model
        self.residual = residual
        self.row = np.arange(len(model))

    def masses(self) -> np.ndarray:
        return np.bincount(self.model, np.abs(self.residual))

    def begin_tree(self, sum_units: np.ndarray) -> None:
        self.node, self.level = self.model, 0
        self.term = np.rint(self.residual / sum_units.take(self.model))

    def descend(self, feature: np.ndarray, cut: np.ndarray) -> None:
        flat_index = (feature * len(self.row)).take(self.node)
        flat_index += self.row
        goes_right = self.bins.take(flat_index) > cut.take(self.node)
        self.node = np.add(self.node, self.node, out=flat_index)
        self.node += goes_right
        self.level += 1

    def finish_tree(self, leaf_values: np.ndarray) -> None:
        self.residual = self.residual - leaf_values.take(self.node)


class HistogramRows(BinnedRows):
    """Histogram-based split search. Builds only the smaller child's histogram and gets its sibling's by subtraction."""

    def histograms(self, nodes: np.ndarray, level_size: int) -> np.ndarray:
        """Return cumulative histograms indexed by (node, feature, bin).

        The real part holds the residual sum left of the split, and the imaginary part holds the row count.
        """
        cells_per_node = len(self.bins) * BINS
        offsets = np.full(level_size, -1)
        offsets[nodes] = np.arange(len(nodes)) * cells_per_node
        offsets = offsets.take(self.node)
        active_rows = np.flatnonzero(offsets >= 0)
        hist = np.zeros(len(nodes) * cells_per_node, complex)
        for start in range(0, len(active_rows), _CHUNK_ROWS):
            rows = active_rows[start : start + _CHUNK_ROWS]
            cell_indices = self._cells.take(rows, axis=0) + offsets.take(rows)[:, None]
            np.add.at(
                hist,
                cell_indices.ravel(),
                (self.term.take(rows) + 1j).repeat(len(self.bins)),
            )
        hist = hist.reshape(len(nodes), -1, BINS)
        return hist.cumsum(axis=2, out=hist)

    def best_splits(
        self, nodes: np.ndarray, node_sizes: np.ndarray, penalty: float
    ) -> BestSplits:
        if self.level:
            parents = np.unique(nodes // 2)
            smaller_children = 2 * parents + (
                node_sizes[2 * parents + 1] < node_sizes[2 * parents]
            )
            hists = dict(
                zip(
                    smaller_children.tolist(),
                    self.histograms(smaller_children, len(node_sizes)),
                )
            )
            hists |= {
                node: self._known[node // 2] - hists[node ^ 1]
                for node in nodes.tolist()
                if node not in hists
            }
        else:
            hists = dict(zip(nodes.tolist(), self.histograms(nodes, len(node_sizes))))
        self._known = hists
        return find_best_histogram_splits(
            nodes, [hists[node] for node in nodes.tolist()], penalty
        )

    @cached_property
    def _cells(self) -> np.ndarray:
        return (
            np.ascontiguousarray(self.bins.T)
            + np.arange(len(self.bins), dtype=np.int32) * BINS
        )


def find_best_histogram_splits(
    nodes: np.ndarray, histograms: list[np.ndarray], penalty: float
) -> BestSplits:
    """Find each node's best split, given its cumulative histogram from :meth:`HistogramRows.histograms`."""
    splits = []
    for histogram in histograms:
        cells = histogram.ravel()
        total, left_rows = cells[-1], cells.imag.copy()
        # A bin is a distinct split candidate only if it is non-empty and leaves rows on the right.
        is_candidate = (left_rows > 0) & (left_rows < total.imag)
        is_candidate[1:] &= left_rows[1:] != left_rows[:-1]
        candidates = np.flatnonzero(is_candidate)
        if not len(candidates):
            splits.append((0, 0, total, total))
            continue
        offset, divisor = _gain_offset_and_divisor(
            left_rows.take(candidates), total.real, total.imag, penalty
        )
        merit = np.square(cells.take(candidates).real - offset) / divisor
        best = merit.argmax()
        splits.append((candidates[best], merit[best], cells[candidates[best]], total))
    cell, merit, left, total = map(np.array, zip(*splits))
    return BestSplits(
        nodes,
        *np.divmod(cell, BINS),
        merit,
        left.real,
        left.imag,
        total.real,
        total.imag,
    )


class SortedRows(BinnedRows):
    """Presorted split search. For each feature, rows are kept grouped by node and sorted by bin within each node."""

    def best_splits(
        self, nodes: np.ndarray, node_sizes: np.ndarray, penalty: float
    ) -> BestSplits:
        order, bins = (
            self._narrowed(nodes, len(node_sizes)) if self.level else self._at_roots
        )
        self._order, self._order_bins = order, bins
        node = self.node.take(order[0])
        starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        counts = np.concatenate([starts[1:], [len(node)]]) - starts

        # Segmented cumulative sum: subtracting the previous node's total resets the sum at each node boundary.
        left_sums = self.term.astype(np.int64).take(order)
        node_sums = np.add.reduceat(left_sums[0], starts)
        left_sums[:, starts[1:]] -= node_sums[:-1]
        left_sums = left_sums.cumsum(axis=1, out=left_sums)

        # At a given position every feature has the same left row count, so only the sums need comparing.
        left_rows = np.arange(1.0, len(node) + 1) - starts.repeat(counts)
        offset, divisor = _gain_offset_and_divisor(
            left_rows, node_sums.repeat(counts), counts.repeat(counts), penalty
        )
        centered_sums = left_sums.astype(float)
        centered_sums -= offset
        centered_sums.ravel()[:-1] *= bins.ravel()[:-1] != bins.ravel()[1:]
        merit = (
            np.square(np.abs(centered_sums, out=centered_sums).max(axis=0)) / divisor
        )
        merit[starts + counts - 1] = 0

        best_merit = np.maximum.reduceat(merit, starts)
        ties = np.flatnonzero(merit == best_merit.repeat(counts))
        cells = centered_sums[:, ties].argmax(axis=0) * len(node) + ties
        feature, position = np.divmod(
            np.minimum.reduceat(cells, ties.searchsorted(starts)), len(node)
        )
        split_fields = (
            bins[feature, position],
            best_merit,
            left_sums[feature, position],
            left_rows[position],
        )
        return BestSplits(
            node[starts], feature, *split_fields, node_sums.astype(float), counts
        )

    @cached_property
    def _at_roots(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.model * BINS + self.bins)
        return order, np.take_along_axis(self.bins, order, axis=1)

    def _narrowed(
        self, nodes: np.ndarray, level_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter the parent level's sort order to the rows in ``nodes``, with all left children before right ones."""
        side = np.zeros(level_size, np.uint8)
        side[nodes] = 1 + nodes % 2
        side = side.take(self.node).take(self._order).ravel()
        indices = np.hstack(
            [
                np.flatnonzero(side == side_id).reshape(len(self.bins), -1)
                for side_id in (1, 2)
            ]
        )
        return self._order.take(indices), self._order_bins.take(indices)


def _gain_offset_and_divisor(
    left_rows: np.ndarray, total_sum: np.ndarray, total_rows: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two merit terms that are independent of the left sum: the offset to subtract and the divisor."""
    left_weight = left_rows + penalty
    total_weight = total_rows + 2 * penalty
    return left_weight * (total_sum / total_weight), left_weight * (
        total_weight - left_weight
    )
