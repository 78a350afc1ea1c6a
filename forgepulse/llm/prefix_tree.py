"""Jaccard similarity join for one tile: probe sets traverse a trie of target sets as a batch."""

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from forgepulse.llm.arrays import Ragged


class PrefixTree:
    """A path-compressed trie. Paths are sorted, so each node is an index range of paths."""

    def __init__(self, paths: Ragged, members: np.ndarray):
        self.members = np.array(
            sorted(members, key=lambda member: paths[member].tobytes())
        )
        self.paths = [paths[member] for member in self.members]
        self.lengths = paths.lengths[self.members]
        self.shared = np.array(
            [_common_prefix_length(*pair) for pair in itertools.pairwise(self.paths)]
        )

    def depth(self, low: int, high: int) -> int:
        """Return the number of tokens on the path from the root to the node."""
        return (
            self.lengths[low] if high - low == 1 else self.shared[low : high - 1].min()
        )

    def children(self, low: int, high: int, depth: int) -> Iterator[tuple[int, int]]:
        split_points = low + 1 + np.flatnonzero(self.shared[low : high - 1] == depth)
        return itertools.pairwise([low, *split_points.tolist(), high])


def similar_sets(
    sets: Ragged, is_probe: np.ndarray, is_target: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (target, similar probes, overlaps) for each matched target, excluding self-matches.

    Each row of `sets` must be in the global token order. The overlap with a node's path is
    computed once for all sets in its subtree. A probe is pruned from a subtree as soon as their
    remaining tokens cannot raise the overlap enough to meet the threshold.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes, paths = sets.lengths, _shared_tokens(sets)
    viable = paths.lengths * denominator >= sizes * numerator
    probes = np.flatnonzero(viable & is_probe)
    targets = np.flatnonzero(viable & is_target)
    if viable.sum() < 2 or not len(probes) or not len(targets):
        return

    tree = PrefixTree(paths, targets)
    probe_paths = paths.take(probes)
    vocab_size = int(paths.values.max()) + 1
    has_token = np.zeros((vocab_size, len(probes)), bool)
    has_token[probe_paths.values, probe_paths.owners] = True
    probe_token_keys = probe_paths.owners * vocab_size + probe_paths.values
    probe_sizes = sizes[probes]
    target_sizes = sizes[tree.members]

    stack = [(0, len(targets), 0, np.arange(len(probes)), 0)]
    while stack:
        low, high, parent_depth, active, overlap = stack.pop()
        depth, path = tree.depth(low, high), tree.paths[low]
        overlap = overlap + has_token[path[parent_depth:depth]][:, active].sum(axis=0)
        cursors = np.searchsorted(
            probe_token_keys,
            active * vocab_size + (path[depth - 1] + 1 if depth else 0),
        )
        remaining = np.minimum(
            probe_paths.offsets[active + 1] - cursors,
            tree.lengths[low:high].max() - depth,
        )
        required = numerator * (probe_sizes[active] + target_sizes[low:high].min())
        is_candidate = (overlap + remaining) * (numerator + denominator) >= required
        if high - low == 1:
            is_candidate &= probes[active] != tree.members[low]
        active, overlap = active[is_candidate], overlap[is_candidate]
        if len(active) and high - low == 1:
            yield tree.members[low], probes[active], overlap
        elif len(active):
            stack += [
                (*node, depth, active, overlap)
                for node in tree.children(low, high, depth)
            ]


def _shared_tokens(sets: Ragged) -> Ragged:
    """Keep tokens found in multiple sets, as ranks. Others add trie branches but no overlap."""
    _, tokens, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    ranks = np.cumsum(counts > 1, dtype=np.int32) - 1
    return sets.with_values(ranks[tokens]).where(counts[tokens] > 1)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())
