"""Histogram-based split finding for decision trees.

Finding a split only requires the gradient and hessian sums of the node's rows per feature and bin.
These sums are additive across partitions, so it does not matter where they are computed. Split
gains and leaf values follow the regularised second-order objective of Chen and Guestrin (2016).

Arrays of sums store gradients at index 0 of their first axis and hessians at index 1.
*Packed* sums are complex numbers, gradient + hessian * 1j, so that one operation handles both.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from cuvee.learners.bins import N_BINS
from cuvee.models.trees import LEVELS_PER_STEP, Tree, pick

# A leaf is its own left child and routes all bins left. `lot` is the node's random seed.
NODE = np.dtype(
    [
        ("value", "<f8"),
        ("gain", "<f8"),
        ("lot", "<u8"),
        ("left", "<i4"),
        ("depth", "<i4"),
        ("feature", "<i4"),
        ("last_left_bin", "<i4"),
    ]
)

# Minimum split gain, so that rounding error alone cannot cause a split.
MIN_GAIN = 1e-6

_PAIRS_AT_ONCE = 64
_NODES_PER_BATCH = 128

# Below this row count, building a histogram directly is faster than computing parent - sibling.
_MIN_ROWS_FOR_SUBTRACTION = 64

# Row sampling stride for estimating node sizes. Affects performance only, never the splits.
_GLANCE = 8


def splitmix64(seeds: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Derive deterministic 64-bit random values from seeds and a salt using SplitMix64."""
    mixed = seeds + (np.atleast_1d(salt).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def build_histograms(
    bins: np.ndarray, row_stats: np.ndarray, place: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Sum each of `row_stats` by node, feature and bin. `place` holds each row's node index."""
    shape = (n_nodes, bins.shape[1], N_BINS)
    sums = np.empty((len(row_stats), *shape))
    node_offsets = place * N_BINS
    # With many rows per node, it is faster to build a joint histogram of two features and
    # marginalise it.
    n_paired = bins.shape[1] // 2 * 2 if len(bins) > 4 * n_nodes * N_BINS**2 else 0
    for feature in range(0, n_paired, 2):
        cells = node_offsets + bins[:, feature]
        cells *= N_BINS
        cells += bins[:, feature + 1]
        for stat_sums, stat in zip(sums, row_stats):
            joint = np.bincount(cells, stat, n_nodes * N_BINS**2).reshape(
                -1, N_BINS, N_BINS
            )
            stat_sums[:, feature], stat_sums[:, feature + 1] = joint.sum(
                axis=2
            ), joint.sum(axis=1)
    for feature, feature_bins in enumerate(bins.T[n_paired:], n_paired):
        cells = node_offsets + feature_bins
        for stat_sums, stat in zip(sums, row_stats):
            stat_sums[:, feature] = np.bincount(cells, stat, n_nodes * N_BINS).reshape(
                -1, N_BINS
            )
    return sums


def _pack_complex(sums: np.ndarray) -> np.ndarray:
    packed = np.empty(sums.shape[1:], complex)
    packed.real, packed.imag = sums[:2]
    return packed


def _unpack_complex(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed.real, packed.imag


@dataclass(frozen=True)
class TreeGrowthParams:
    """Growth limits and regularisation parameters for a single tree."""

    max_depth: float
    min_child_weight: float
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0

    def leaf_value(self, sums: np.ndarray) -> np.ndarray:
        return 0.0 - np.sign(sums[0]) * self._pull(sums) / self._resistance(sums)

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Return the structure score: twice the loss reduction of a leaf with these sums."""
        score = self._pull(sums)
        score *= score
        score /= self._resistance(sums)
        return score

    def may_split(self, sums: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return (sums[1] >= 2 * self.min_child_weight) & (depth < self.max_depth)

    def eligible(self, gains: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return the best `gains` by node and feature, with 0 for features a node may not use."""
        return gains

    def best_cuts(
        self, cum_hist: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gain, feature and last left bin of each node's best split.

        `cum_hist` holds packed cumulative histograms. Only splits directly after a non-empty bin
        and with enough weight on both sides are evaluated. This leaves few candidates in the small
        nodes that make up most of a deep tree.
        """
        n_nodes, n_features, _ = cum_hist.shape
        flat, total = cum_hist.ravel(), cum_hist[:, 0, -1]
        weight = flat.imag.copy().reshape(n_nodes, -1)
        is_valid = weight >= self.min_child_weight
        is_valid &= (
            np.subtract(total.imag[:, None], weight, out=weight)
            >= self.min_child_weight
        )
        is_nonempty = np.ones(len(flat), bool)
        components = flat.view(float)
        np.not_equal(
            (components[2:] != components[:-2]).view(np.uint16), 0, out=is_nonempty[1:]
        )
        is_nonempty[::N_BINS] = True
        candidates = np.flatnonzero(is_valid.ravel() & is_nonempty)
        if not len(candidates):
            return np.zeros(n_nodes), *np.zeros((2, n_nodes), np.intp)

        starts = candidates.searchsorted(np.arange(0, len(flat) + 1, N_BINS))
        left = pick(flat, candidates)
        right = total.repeat(starts[n_features::n_features] - starts[:-1:n_features])
        right -= left
        scores = self.merit(_unpack_complex(left))
        scores += self.merit(_unpack_complex(right))
        best_scores = np.zeros(n_nodes * n_features)
        splittable = np.flatnonzero(starts[:-1] < starts[1:])
        best_scores[splittable] = np.maximum.reduceat(scores, starts.take(splittable))
        gains = self.eligible(
            best_scores.reshape(-1, n_features)
            - self.merit(_unpack_complex(total))[:, None],
            seeds,
        )
        feature = gains.argmax(axis=1)
        best_idx = np.arange(0, len(best_scores), n_features) + feature
        feature_scores = scores.take(
            starts[best_idx, None] + np.arange(N_BINS), mode="clip"
        )
        first_best = starts[best_idx] + (
            feature_scores == best_scores[best_idx, None]
        ).argmax(axis=1)
        return (
            gains.take(best_idx),
            feature,
            candidates.take(first_best, mode="clip") % N_BINS,
        )

    def _pull(self, sums: np.ndarray) -> np.ndarray:
        abs_gradient = np.abs(sums[0])
        abs_gradient -= self.reg_alpha
        return np.maximum(abs_gradient, 0, out=abs_gradient)

    def _resistance(self, sums: np.ndarray) -> np.ndarray:
        return sums[1] + max(self.reg_lambda, 1e-30)


class BinnedTree:
    """A tree being grown on binned features. Each right child is stored just after its sibling."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def leaf(cls, lot: int = 0, depth: int = 0) -> "BinnedTree":
        return cls(np.array([(0, 0, lot, 0, depth, 0, N_BINS)], NODE))

    def split(self, nodes: np.ndarray, cum_hist: np.ndarray, params: TreeGrowthParams):
        """Split the `nodes` that have enough gain, given their inclusive cumulative histograms.

        Returns the split nodes' indices in `nodes`, their child pairs, and the children's sums.
        """
        total = cum_hist[:, :, 0, -1]
        gain, feature, last_bin = params.best_cuts(
            _pack_complex(cum_hist), self.nodes["lot"][nodes]
        )
        left = cum_hist[:, np.arange(len(nodes)), feature, last_bin]
        return self.cut(nodes, gain, feature, last_bin, left, total, params)

    def cut(
        self,
        nodes: np.ndarray,
        gain: np.ndarray,
        feature: np.ndarray,
        last_bin: np.ndarray,
        left: np.ndarray,
        total: np.ndarray,
        params: TreeGrowthParams,
    ):
        """Like `split`, but with precomputed `best_cuts` results and `left` and `total` sums."""
        self.nodes["value"][nodes] = params.leaf_value(total)
        can_split = params.may_split(total, self.nodes["depth"][nodes])
        split_idx = np.flatnonzero(can_split & (gain > MIN_GAIN))
        parents = nodes[split_idx]
        sums = np.stack([left, total - left], axis=2).take(split_idx, axis=1)

        children = len(self.nodes) + np.arange(2 * len(split_idx)).reshape(-1, 2)
        new_nodes = np.zeros(children.shape, NODE)
        new_nodes["left"], new_nodes["last_left_bin"] = children, N_BINS
        new_nodes["value"] = params.leaf_value(sums)
        new_nodes["depth"] = self.nodes["depth"][parents, None] + 1
        new_nodes["lot"] = splitmix64(self.nodes["lot"][parents, None], np.arange(2))
        self.nodes["left"][parents], self.nodes["gain"][parents] = (
            children[:, 0],
            gain[split_idx],
        )
        self.nodes["feature"][parents] = feature[split_idx]
        self.nodes["last_left_bin"][parents] = last_bin[split_idx]
        self.nodes = _concat_records([self.nodes, new_nodes.ravel()])
        return split_idx, children, sums

    def descend(
        self,
        nodes: np.ndarray,
        bins: np.ndarray,
        row_offsets: np.ndarray,
        n_levels: int = 1,
    ) -> np.ndarray:
        """Route rows `n_levels` down from `nodes`. `row_offsets` index into contiguous `bins`."""
        feature, left = (
            self.nodes[field].astype(np.intp) for field in ("feature", "left")
        )
        last_left_bin = self.nodes["last_left_bin"].astype(np.uint8)
        for _ in range(n_levels):
            row_bins = pick(bins.ravel(), pick(feature, nodes) + row_offsets)
            nodes = pick(left, nodes) + (row_bins > pick(last_left_bin, nodes))
        return nodes

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in the current tree."""
        feature, left = (
            self.nodes[field].astype(np.intp) for field in ("feature", "left")
        )
        last_left_bin = self.nodes["last_left_bin"].astype(np.uint8)
        if len(left) <= _NODES_PER_BATCH:
            # Comparing whole columns, one split at a time, is faster than a lookup per row.
            columns = {
                col: np.ascontiguousarray(bins[:, col]) for col in set(feature.tolist())
            }
            nodes = np.zeros(len(bins), np.uint8)
            for node in np.flatnonzero(left != np.arange(len(left))).tolist():
                step = (columns[feature[node]] > last_left_bin[node]) + np.uint8(
                    left[node] - node
                )
                nodes += (nodes == node) * step
            return nodes.astype(np.intp)
        # Path lengths vary widely, so stop processing rows once they reach a leaf.
        bins, is_internal = np.ascontiguousarray(bins), left != np.arange(len(left))
        rows, (nodes, leaf_ids) = np.arange(len(bins)), np.zeros(
            (2, len(bins)), np.intp
        )
        while len(rows):
            leaf_ids[rows] = nodes = self.descend(
                nodes, bins, rows * bins.shape[1], LEVELS_PER_STEP
            )
            active = np.flatnonzero(pick(is_internal, nodes))
            rows = pick(rows, active)
            nodes = pick(nodes, active)
        return leaf_ids

    def add_leaves(self, sums: np.ndarray, bins: np.ndarray) -> None:
        """Add each row's leaf value to `sums` in place."""
        sums += pick(self.nodes["value"], self.leaves_of(bins))

    def with_branches(self, branches: dict[int, np.ndarray]) -> "BinnedTree":
        """Return a copy of this tree with the given leaves replaced by subtrees."""
        parts = [self.nodes.copy()]
        n_nodes = len(self.nodes)
        for leaf in sorted(branches):
            branch = branches[leaf].copy()
            branch["left"] = branch["left"] + n_nodes - 1 if len(branch) > 1 else leaf
            parts[0][leaf] = branch[0]
            parts.append(branch[1:])
            n_nodes += len(branch) - 1
        return BinnedTree(_concat_records(parts))

    def to_tree(self, edges: np.ndarray) -> Tree:
        feature, left = (
            self.nodes[field].astype(np.intp) for field in ("feature", "left")
        )
        return Tree(
            feature=feature,
            threshold=edges[
                feature, np.minimum(self.nodes["last_left_bin"], N_BINS - 1)
            ],
            missing_left=np.ones(len(left), bool),
            left=left,
            right=left + (left != np.arange(len(left))),
            value=self.nodes["value"].copy(),
        )


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate node arrays as raw bytes, which is many times faster than field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(NODE)


def grow_trees(
    leaves: Sequence[BinnedTree],
    row_counts: Sequence[int],
    bins: np.ndarray,
    grad_hess: np.ndarray,
    params: TreeGrowthParams,
) -> list[np.ndarray]:
    """Grow a batch of single-leaf trees together and return each tree's nodes.

    Each tree is trained on a consecutive slice of rows, with lengths given by `row_counts`.
    """
    forest = BinnedTree(_concat_records([leaf.nodes for leaf in leaves]))
    level = np.arange(len(leaves))
    forest.nodes["left"] = level
    grow_branch(forest, bins, grad_hess, params, level.repeat(row_counts))
    left = forest.nodes["left"]
    root = np.arange(len(forest.nodes))
    while len(level := level[left[level] != level]):
        root[left[level]] = root[left[level] + 1] = root[level]
        level = np.concatenate([left[level], left[level] + 1])
    order = root.argsort(kind="stable")
    starts = root.take(order).searchsorted(np.arange(len(leaves)))
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    forest.nodes["left"] = inverse_order.take(left) - starts.take(root)
    return np.split(forest.nodes.take(order), starts[1:])


def grow_branch(
    tree: BinnedTree,
    bins: np.ndarray,
    grad_hess: np.ndarray,
    params: TreeGrowthParams,
    roots: np.ndarray | int = 0,
) -> np.ndarray:
    """Grow a single leaf into a full tree from all its rows, and return each row's leaf index.

    If `tree` holds several single-leaf trees, `roots` gives each row's root.
    Growth is level-wise. Only large nodes cache their histograms for the next level, so histogram
    memory is bounded by the row count.
    """
    bins, packed, leaf_ids = (
        np.ascontiguousarray(bins),
        _pack_complex(grad_hess),
        np.empty(len(bins), np.intp),
    )
    rows, node, is_nonzero = (
        np.arange(len(bins)),
        np.full(len(bins), roots, np.intp),
        packed != 0,
    )
    row_offsets = rows * bins.shape[1]
    direct = np.arange(len(tree.nodes))
    derived = []
    while len(direct):
        node_to_slot = np.full(len(tree.nodes), -1)
        node_to_slot[direct] = np.arange(len(direct))
        selected = np.flatnonzero(pick(node_to_slot >= 0, node) & is_nonzero)
        selected_rows = pick(rows, selected)
        slots = pick(node_to_slot, pick(node, selected))
        splits, hist_cache = [], {}
        for nodes, cum_hist, should_cache in _iter_cumulative_histograms(
            bins, packed, selected_rows, slots, direct, derived
        ):
            gain, feature, last_bin = params.best_cuts(
                cum_hist, tree.nodes["lot"][nodes]
            )
            left_and_total = (
                cum_hist[np.arange(len(nodes)), feature, last_bin],
                cum_hist[:, 0, -1],
            )
            splits.append(
                (
                    nodes,
                    gain,
                    feature,
                    last_bin,
                    *(np.array(_unpack_complex(s)) for s in left_and_total),
                )
            )
            if should_cache:
                hist_cache |= zip(nodes.tolist(), cum_hist)
        nodes, *splits = (np.concatenate(parts, axis=-1) for parts in zip(*splits))
        split_idx, children, sums = tree.cut(nodes, *splits, params)
        can_split = params.may_split(sums, tree.nodes["depth"][children])
        node = tree.descend(node, bins, row_offsets)

        row_counts = (
            _GLANCE * np.bincount(node[::_GLANCE], minlength=len(tree.nodes))[children]
        )
        direct, derived = _plan_next_level(
            nodes[split_idx], children, can_split, row_counts, hist_cache
        )
        if row_counts.sum() < 0.75 * len(rows):
            leaf_ids[rows] = node
            active = np.flatnonzero(node >= len(tree.nodes) - children.size)
            rows, node, is_nonzero = (
                pick(values, active) for values in (rows, node, is_nonzero)
            )
            row_offsets = rows * bins.shape[1]
    leaf_ids[rows] = node
    return leaf_ids


def _plan_next_level(
    parents: np.ndarray,
    children: np.ndarray,
    can_split: np.ndarray,
    row_counts: np.ndarray,
    hist_cache: dict[int, np.ndarray],
) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Decide which child histograms to build directly and which to derive by subtraction.

    Returns the children to build directly and a list of (larger sibling, parent histogram) pairs,
    aligned with the leading entries of those children.
    """
    is_derived = can_split & (row_counts >= _MIN_ROWS_FOR_SUBTRACTION)
    is_derived &= row_counts.argmax(axis=1)[:, None] == np.arange(2)
    is_derived &= np.fromiter(map(hist_cache.__contains__, parents.tolist()), bool)[
        :, None
    ]
    has_derived = is_derived[:, 0] | is_derived[:, 1]
    direct = [
        children[is_derived[:, ::-1]],
        children[can_split & ~has_derived[:, None]],
    ]
    parent_hists = map(hist_cache.get, parents[has_derived].tolist())
    return np.concatenate(direct), list(
        zip(children[is_derived].tolist(), parent_hists)
    )


def _iter_cumulative_histograms(
    bins: np.ndarray,
    packed: np.ndarray,
    rows: np.ndarray,
    place: np.ndarray,
    direct: np.ndarray,
    derived: Sequence[tuple[int, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield batches of nodes, their packed cumulative histograms, and whether to cache them.

    `place` gives, for each of `rows`, the index of its node in `direct`.
    """
    batch_offsets = range(0, len(direct), _PAIRS_AT_ONCE)
    ends = [len(rows)]
    if len(batch_offsets) > 1:
        batch_ids = (place // _PAIRS_AT_ONCE).astype(
            np.min_scalar_type(len(batch_offsets))
        )
        order = batch_ids.argsort(kind="stable")
        ends = np.bincount(batch_ids, None, len(batch_offsets)).cumsum()
        rows = pick(rows, order)
        place = pick(place, order)
    for offset, start, end in zip(batch_offsets, [0, *ends], ends):
        nodes, siblings = (
            part[offset : offset + _PAIRS_AT_ONCE] for part in (direct, derived)
        )
        cum_hist = np.empty(
            (len(nodes) + len(siblings), bins.shape[1], N_BINS), complex
        )
        sums = cum_hist[: len(nodes)]
        flat = cum_hist.ravel()
        batch_rows = rows[start:end]
        node_offsets = (place[start:end] - offset) * cum_hist[0].size
        batch_grad_hess = pick(packed, batch_rows)
        sums.view(float).fill(0)
        for feature, feature_bins in enumerate(pick(bins, batch_rows).T):
            np.add.at(
                flat[feature * N_BINS :], node_offsets + feature_bins, batch_grad_hess
            )
        np.cumsum(sums, axis=2, out=sums)
        for (_, parent_hist), direct_hist, sibling_hist in zip(
            siblings, sums, cum_hist[len(nodes) :]
        ):
            np.subtract(parent_hist, direct_hist, out=sibling_hist)
        nodes = np.concatenate(
            [nodes, np.array([node for node, _ in siblings], np.intp)]
        )
        yield nodes, cum_hist, bool(siblings) or len(
            batch_rows
        ) >= _MIN_ROWS_FOR_SUBTRACTION * len(nodes)
