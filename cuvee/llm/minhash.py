"""Executor-side LSH forest routines: shingling, MinHash labels and exact tile verification."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

# A label is a hash of the MinHash values in the shortest prefix, followed by this many bits of each
# additional value. Accidental collisions only make a pair a candidate one level early.
DIGIT_BITS = 4

MATCH_COLUMNS = (
    "text_id bigint, root bigint, n_links bigint, n_found bigint, n_expected array<double>, "
    "partners array<struct<other_id: bigint, similarity: double>>"
)

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512
_MAX_DEPTH = 32


def _combine_hashes(columns: Sequence[np.ndarray], state: np.ndarray) -> np.ndarray:
    """Combine several 64-bit columns into one order-dependent hash."""
    for values in columns:
        state = (state ^ values) * _HASH_MULTIPLIER
        state ^= state >> 29
    return state


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters, including the similarity threshold and target recall.

    The search goes no shallower than the depth at which a pair exactly at `threshold` is found with
    probability `target_recall`. Full labels are `extra_levels` longer than that minimum depth.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    n_trees: int = 32
    extra_levels: int = 2
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.n_trees < 64
            and 0 <= self.extra_levels <= 4
        ):
            raise ValueError(
                "A forest takes a threshold in (0, 1], 1 to 63 trees, 0 to 4 levels"
            )
        if self.recall(self.threshold, 1) < self.target_recall:
            raise ValueError("These trees are too few for the target recall")

    def recall(self, similarity, depth):
        """Return the probability that texts with this similarity share a prefix of this depth."""
        return 1 - (1 - similarity**depth) ** self.n_trees

    @cached_property
    def depths(self) -> tuple[int, ...]:
        """Prefix lengths in search order, longest first."""
        min_depth = max(
            depth
            for depth in range(1, _MAX_DEPTH + 1)
            if self.recall(self.threshold, depth) >= self.target_recall
        )
        return tuple(range(min_depth + self.extra_levels, min_depth - 1, -1))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        n_permutations = self.depths[0] * self.n_trees
        return (
            np.random.default_rng(self.seed).integers(
                0, 2**32, n_permutations, np.uint32
            )
            | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a UTF-8 text's word shingles."""
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        width = min(self.shingle_words, len(words))
        n = len(words) - width + 1
        hashes = np.sort(
            _combine_hashes(
                [words[i : i + n] for i in range(width)], np.ones(n, np.uint64)
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, text: bytes) -> tuple[bytes, int, np.ndarray]:
        """Return the 128-bit fingerprint, size and per-tree labels of a text's shingle set."""
        shingles = self.shingles(text)
        values = (shingles >> 32).astype(np.uint32)[:, None] | 1
        running_min = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = values[start : start + _SHINGLES_PER_BATCH] * self._multipliers
            np.minimum(running_min, permuted.min(axis=0), out=running_min)
        minhashes = running_min.astype(np.uint64).reshape(-1, self.n_trees)
        labels = _combine_hashes(
            minhashes[: self.depths[-1]], np.arange(self.n_trees, dtype=np.uint64) << 32
        )
        for digits in minhashes[self.depths[-1] :]:
            labels = labels << DIGIT_BITS | digits * _HASH_MULTIPLIER >> 64 - DIGIT_BITS
        return (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            len(shingles),
            labels.view(np.int64),
        )


def verify_tile(
    members: list[dict], forest: LSHForest, depth: int, keep_pairs: bool
) -> Iterator[dict]:
    """Verify a tile's candidate pairs. `members` must share a leader and be sorted by `text_id`.

    Yields a `MATCH_COLUMNS` row for each matched text, with the smallest `text_id` in its connected
    component within the tile and the number of documents it matches. For recall estimation, each
    pair is counted on one side only: it adds 1 to `n_found`, and its inverse detection probability
    at each forest depth to `n_expected`.
    """
    left, right = _find_candidate_pairs(members, forest, depth)
    if not len(left):
        return
    similarity = _jaccard_similarities(members, left, right, forest)
    is_match = similarity >= forest.threshold
    left = left[is_match]
    right = right[is_match]
    similarity = similarity[is_match]

    ids, n_copies = (
        np.array([row[name] for row in members]) for name in ("text_id", "n_copies")
    )
    n_links = np.zeros(len(members), np.int64)
    np.add.at(n_links, left, n_copies[right])
    np.add.at(n_links, right, n_copies[left])
    roots = ids[_find_component_roots(left, right, len(members))]
    weights = 1 / forest.recall(similarity[:, None], np.array(forest.depths))
    offsets = left.searchsorted(np.arange(len(members) + 1))
    for i in np.flatnonzero(n_links):
        span = slice(offsets[i], offsets[i + 1])
        partners = (
            zip(ids[right[span]].tolist(), similarity[span].tolist())
            if keep_pairs
            else None
        )
        yield {
            "text_id": ids[i],
            "root": roots[i],
            "n_links": n_links[i],
            "n_found": span.stop - span.start,
            "n_expected": weights[span].sum(axis=0),
            "partners": partners and list(partners),
        }


def _find_candidate_pairs(
    members: list[dict], forest: LSHForest, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs that collide at `depth` but no deeper, first in one of this leader's trees."""
    shift = DIGIT_BITS * (forest.depths[0] - depth)
    labels, trees = (
        np.array([row[name] for row in members]) for name in ("labels", "trees")
    )
    is_left, is_right = np.array(
        [(row["is_left"], row["is_right"]) for row in members]
    ).T
    right_indices = np.flatnonzero(is_right)
    pairs = [np.zeros((2, 0), np.intp)]
    for i in np.flatnonzero(is_left):
        candidates = right_indices[right_indices > i] if is_right[i] else right_indices
        diff_bits = labels[candidates] ^ labels[i]
        collisions = diff_bits >> shift == 0
        is_new = collisions.any(axis=1) & (
            trees[i] >> collisions.argmax(axis=1) & 1 == 1
        )
        if shift:
            is_new &= (diff_bits >> shift - DIGIT_BITS).all(axis=1)
        if is_new.any():
            pairs.append(np.stack(np.broadcast_arrays(i, candidates[is_new])))
    return tuple(np.concatenate(pairs, axis=1))


def _jaccard_similarities(
    members: list[dict], left: np.ndarray, right: np.ndarray, forest: LSHForest
) -> np.ndarray:
    """Compute the Jaccard similarity of each pair. `left` must be in ascending order."""
    indices = np.union1d(left, right).tolist()
    shingle_sets = [forest.shingles(members[i]["text"]) for i in indices]
    sizes = np.zeros(len(members), np.int64)
    sizes[indices] = list(map(len, shingle_sets))
    vocabulary, inverse = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    shingle_ids = dict(zip(indices, np.split(inverse, sizes[indices].cumsum()[:-1])))

    left_mask = np.zeros(len(vocabulary), np.int32)
    n_shared = []
    left_indices, starts = np.unique(left, return_index=True)
    for i, candidates in zip(left_indices.tolist(), np.split(right, starts[1:])):
        left_mask[shingle_ids[i]] = 1
        hits = left_mask[np.concatenate([shingle_ids[j] for j in candidates.tolist()])]
        n_shared.append(
            np.add.reduceat(hits, sizes[candidates].cumsum() - sizes[candidates])
        )
        left_mask[shingle_ids[i]] = 0
    n_shared = np.concatenate(n_shared)
    return n_shared / (sizes[left] + sizes[right] - n_shared)


def _find_component_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Map each of `n` vertices to the smallest index in its connected component."""
    roots = np.arange(n)
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
