"""Link 64-bit fingerprints within a maximum Hamming distance using a self-join of binary tries.

The join traverses pairs of nodes and prunes a pair as soon as the Hamming distance between their prefixes exceeds
``budget``. Almost nothing is pruned near the root, so those levels are skipped as in Manku, Jain and Das Sarma
(2007): when the bits are split into ``budget + 2`` blocks, any matching pair agrees exactly on at least two. For each
choice of two blocks, only fingerprints that agree on both share a trie. Spark distributes these tries across tasks
and splits large ones into subtries that are joined pairwise.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_bounds, batch_by_size
from tillhouse.llm.runtime import store
from tillhouse.operators.ranking import with_row_number

#: Maximum number of fingerprints in a trie or subtrie.
MAX_TRIE_LEAVES = 1024

_FOREST_LEAVES = 1 << 17
_FRONTIER_PAIRS = 1 << 16
_BITS_PER_STEP = 3


class _TrieForest:
    """Path-compressed binary tries, one per sorted list of distinct fingerprints. Roots are numbered first."""

    def __init__(self, leaves: np.ndarray, bounds: np.ndarray):
        low, high = bounds[:-1], bounds[1:] - 1
        levels, n_nodes = [], 0
        while len(low):
            suffix_mask = leaves[low] ^ leaves[high]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = suffix_mask != 0
            n_nodes += len(low)
            levels.append(
                (low, suffix_mask, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            low = low[is_internal]
            high = high[is_internal]
            child_mask = suffix_mask[is_internal] >> 1
            last_left, first_right = low, high
            while (first_right - last_left > 1).any():
                middle = (last_left + first_right) >> 1
                is_left = leaves[middle] ^ leaves[low] <= child_mask
                last_left = np.where(is_left, middle, last_left)
                first_right = np.where(is_left, first_right, middle)
            low = np.column_stack([low, first_right]).ravel()
            high = np.column_stack([last_left, high]).ravel()
        #: Per node: the index of its first leaf, a mask of the bits below its prefix, and the index of its left child.
        self.first_leaf, self.undecided, self.child = map(np.concatenate, zip(*levels))
        self.prefix = leaves[self.first_leaf]

    def close_leaves(
        self, left: np.ndarray, right: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield leaf pairs within ``budget`` under the given node pairs. Depth-first traversal bounds the frontier."""
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            suffix_mask = self.undecided[left] | self.undecided[right]
            within_budget = (
                np.bitwise_count(
                    (self.prefix[left] ^ self.prefix[right]) & ~suffix_mask
                )
                <= budget
            )
            is_match = within_budget & (suffix_mask == 0)
            yield self.first_leaf[left[is_match]], self.first_leaf[right[is_match]]

            left = left[within_budget & ~is_match]
            right = right[within_budget & ~is_match]
            self_child = self.child[left[left == right]]
            left, right = left[left != right], right[left != right]
            expand_left = self.undecided[left] >= self.undecided[right]
            child = self.child[np.where(expand_left, left, right)]
            other = np.where(expand_left, right, left)
            left = np.concatenate(
                [self_child, self_child, self_child + 1, child, child + 1]
            )
            right = np.concatenate(
                [self_child, self_child + 1, self_child + 1, other, other]
            )
            for start in range(0, len(left), _FRONTIER_PAIRS):
                stack.append(
                    (
                        left[start : start + _FRONTIER_PAIRS],
                        right[start : start + _FRONTIER_PAIRS],
                    )
                )


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``root`` maps each element to the smallest member of its set."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _join_tries(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield links between matching fingerprints. Each input row holds one trie to self-join or two tries to join."""
    for batch in batches:
        tries = batch["tries"].flatten()
        row_bounds = lengths_to_bounds(batch["tries"].value_lengths())
        trie_bounds = lengths_to_bounds(tries.value_lengths())
        leaf_counts = np.diff(trie_bounds[row_bounds]).tolist()
        for row_indices in batch_by_size(
            range(len(batch)), leaf_counts.__getitem__, _FOREST_LEAVES
        ):
            chunk_bounds = row_bounds[row_indices[0] : row_indices[-1] + 2]
            chunk = tries[chunk_bounds[0] : chunk_bounds[-1]]
            leaves = chunk.flatten().to_numpy()
            forest = _TrieForest(
                leaves.view(np.uint64), lengths_to_bounds(chunk.value_lengths())
            )
            distinct, inverse = np.unique(leaves, return_inverse=True)
            root = np.arange(len(distinct))
            for left, right in forest.close_leaves(
                chunk_bounds[:-1] - chunk_bounds[0],
                chunk_bounds[1:] - 1 - chunk_bounds[0],
                budget,
            ):
                root = _union_sets(root, inverse[left], inverse[right])
            is_linked = distinct != distinct[root]
            yield pa.record_batch(
                {
                    "fingerprint": distinct[is_linked],
                    "linked_to": distinct[root[is_linked]],
                }
            )


def _error_free_masks(budget: int, exact_blocks: int) -> list[int]:
    """Return signed bitmasks such that any pair within ``budget`` matches exactly under at least one of them."""
    n_blocks = budget + exact_blocks
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, exact_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_candidate_run_pairs(runs: DataFrame, budget: int) -> DataFrame:
    """Return the ``left`` and ``right`` run pairs that remain after pruning the trie levels above the runs.

    This is the DataFrame equivalent of the traversal in ``_TrieForest.close_leaves``.
    """
    pairs = runs.filter("run = 0").selectExpr("trie", "run AS left", "run AS right")
    for shift in reversed(
        range(0, runs.agg(F.max("run")).first()[0].bit_length(), _BITS_PER_STEP)
    ):
        nodes = runs.groupBy("trie", F.shiftright("run", shift)).agg(
            F.min("first"),
            F.expr("shiftrightunsigned(-1L, 64 - length(bin(min(first) ^ max(last))))"),
        )
        for side in ("left", "right"):
            first_child = F.shiftleft(side, _BITS_PER_STEP)
            children = pairs.withColumn(
                side,
                F.explode(F.sequence(first_child, first_child + 2**_BITS_PER_STEP - 1)),
            )
            pairs = children.join(
                nodes.toDF("trie", side, f"{side}_prefix", f"{side}_undecided"),
                ["trie", side],
            )
        distance_sql = "bit_count((left_prefix ^ right_prefix) & ~(left_undecided | right_undecided))"
        pairs = pairs.filter(f"left <= right AND {distance_sql} <= {budget}").select(
            "trie", "left", "right"
        )
    return pairs


def _subtrie_pairs(leaves: DataFrame, budget: int, trie_leaves: int) -> DataFrame:
    """Split large tries into runs of consecutive leaves, and pair the runs whose prefixes are within ``budget``."""
    numbered = with_row_number(
        leaves, [F.col("fingerprint")], "number", within=["trie"]
    )
    runs = numbered.groupBy(
        "trie", F.expr(f"(number - 1) div {trie_leaves} AS run")
    ).agg(
        F.sort_array(F.collect_set("fingerprint")).alias("leaves"),
        F.min("fingerprint").alias("first"),
        F.max("fingerprint").alias("last"),
    )
    runs = store(runs, "subtries")
    candidate_runs = _find_candidate_run_pairs(runs, budget).withColumn(
        "run", F.explode(F.array_distinct(F.array("left", "right")))
    )
    runs_by_pair = candidate_runs.join(runs, ["trie", "run"]).groupBy(
        "trie", "left", "right"
    )
    return runs_by_pair.agg(F.collect_list("leaves").alias("tries")).select("tries")


def spanning_links(
    fingerprints: DataFrame,
    budget: int,
    exact_blocks: int = 2,
    trie_leaves: int = MAX_TRIE_LEAVES,
) -> DataFrame:
    """Return ``(fingerprint, linked_to)`` edges with the same connected components as all pairs within ``budget``.

    ``fingerprints`` must have a unique bigint ``fingerprint`` column and should be materialized. Each task reduces its
    matching pairs to one link per fingerprint, so a dense component yields no more rows than a sparse one. Increasing
    ``exact_blocks`` produces more, smaller tries; three is suitable for billions of fingerprints. Neither
    ``exact_blocks`` nor ``trie_leaves`` affects the resulting components.
    """
    masks = ", ".join(f"{mask}L" for mask in _error_free_masks(budget, exact_blocks))
    masked = fingerprints.selectExpr("fingerprint", f"explode(array({masks})) AS mask")
    leaves = masked.selectExpr(
        "xxhash64(mask, fingerprint & mask) AS trie", "fingerprint"
    )
    large_tries = store(
        leaves.groupBy("trie").count().filter(F.col("count") > trie_leaves),
        "large-tries",
    )
    small_tries = (
        leaves.join(large_tries, "trie", "left_anti")
        .groupBy("trie")
        .agg(F.collect_set("fingerprint").alias("leaves"))
    )
    join_inputs = small_tries.filter("size(leaves) > 1").selectExpr(
        "array(sort_array(leaves)) AS tries"
    )
    if not large_tries.isEmpty():
        join_inputs = join_inputs.union(
            _subtrie_pairs(
                leaves.join(large_tries, "trie", "left_semi"), budget, trie_leaves
            )
        )
    links = join_inputs.mapInArrow(
        partial(_join_tries, budget=budget), "fingerprint bigint, linked_to bigint"
    )
    # A task's links depend on its row order. Materialize them so the shuffle cannot mix output from two task attempts.
    return store(links, "links").distinct()
