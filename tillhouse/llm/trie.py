"""Set similarity join between two blocks of sorted sets: build a trie on one and probe it with the other."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tillhouse.llm.alignment import common_prefix_length

# Limits the size of the token-by-probe membership matrix.
_MAX_CELLS = 1 << 24


class TokenSets(NamedTuple):
    """Sets stored as ascending token ids. ``sizes`` also counts tokens that are unique to a set."""

    tokens: list[np.ndarray]
    sizes: np.ndarray


@dataclass
class Node:
    """A trie node whose incoming edge is labelled with the tokens in ``edge``.

    ``ending`` lists the sets that end at this node. ``smallest`` is the minimum set size in the subtree, and
    ``most_left`` is the maximum number of tokens any of its sets has remaining.
    """

    edge: np.ndarray
    most_left: int
    smallest: int
    ending: list[int]
    children: list["Node"] = field(default_factory=list)


def build_trie(sets: TokenSets) -> Node:
    """Build a compressed trie, merging each single-child chain into one edge. Requires at least one set."""
    tokens = sets.tokens
    lengths = np.array([len(path) for path in sets.tokens])
    sorted_ids = sorted(
        range(len(tokens)), key=lambda set_id: tokens[set_id].astype(">u4").tobytes()
    )
    roots: list[Node] = []
    stack = [(roots, sorted_ids, 0)]
    while stack:
        siblings, set_ids, depth = stack.pop()
        prefix_len = depth + common_prefix_length(
            tokens[set_ids[0]][depth:], tokens[set_ids[-1]][depth:]
        )
        terminal_ids = [
            set_id for set_id in set_ids if len(tokens[set_id]) == prefix_len
        ]
        node = Node(
            tokens[set_ids[0]][depth:prefix_len],
            lengths[set_ids].max() - prefix_len,
            sets.sizes[set_ids].min(),
            terminal_ids,
        )
        siblings.append(node)
        for _, branch in groupby(
            set_ids[len(terminal_ids) :],
            lambda set_id, prefix_len=prefix_len: tokens[set_id][prefix_len],
        ):
            stack.append((node.children, list(branch), prefix_len))
    return roots[0]


def find_similar_sets(
    stored: TokenSets,
    probes: TokenSets,
    first_token_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield stored set indices with the indices of the probes whose Jaccard similarity meets the threshold.

    Only pairs whose first common token is marked in ``first_token_mask`` are reported, each exactly once.
    """
    root = build_trie(stored)
    batch_size = max(_MAX_CELLS // len(first_token_mask), 1)
    for start in range(0, len(probes.tokens), batch_size):
        batch = TokenSets(
            probes.tokens[start : start + batch_size],
            probes.sizes[start : start + batch_size],
        )
        for set_id, matches in _traverse_trie(
            root, stored.sizes, batch, first_token_mask, threshold
        ):
            yield set_id, start + matches


def _traverse_trie(
    root: Node,
    sizes: np.ndarray,
    probes: TokenSets,
    first_token_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse the trie with all probes, computing each edge's overlap once for all sets in its subtree.

    A probe is pruned once too few tokens remain, in either the probe or the subtree, for its overlap to
    meet the threshold.
    """
    n_tokens = len(first_token_mask)
    lengths = [len(path) for path in probes.tokens]
    probe_ids = np.arange(len(lengths))
    token_probe_ids = np.repeat(probe_ids, lengths)
    tokens = np.concatenate(probes.tokens)
    membership = np.zeros((n_tokens, len(lengths)), bool)
    membership[tokens, token_probe_ids] = True
    probe_token_keys = token_probe_ids * n_tokens + tokens
    ends = np.cumsum(lengths)
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(
        overlap: np.ndarray, size: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * (denominator + numerator)
            >= (probes.sizes[candidates] + size) * numerator
        )

    stack = [(root, probe_ids, np.zeros_like(probe_ids))]
    while stack:
        node, candidates, overlap = stack.pop()
        if len(node.edge):
            hits = membership[node.edge].take(candidates, axis=1)
            edge_overlap = hits.sum(axis=0)
            is_eligible = np.ones(len(candidates), bool)
            is_first_match = (overlap == 0) & (edge_overlap > 0)
            is_eligible[is_first_match] = first_token_mask[
                node.edge[hits[:, is_first_match].argmax(axis=0)]
            ]
            overlap = overlap + edge_overlap
            remaining = ends[candidates] - np.searchsorted(
                probe_token_keys, candidates * n_tokens + node.edge[-1], "right"
            )
            can_match = is_eligible & meets_threshold(
                overlap + np.minimum(remaining, node.most_left),
                node.smallest,
                candidates,
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
        if len(candidates):
            stack.extend((child, candidates, overlap) for child in node.children)
            for set_id in node.ending:
                yield set_id, candidates[
                    meets_threshold(overlap, sizes[set_id], candidates)
                ]
