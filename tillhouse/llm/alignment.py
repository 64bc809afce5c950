"""Longest common subsequence (LCS) of two sequences in linear memory (Hirschberg, 1975)."""

import numpy as np


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``, in ascending order."""
    shared = set(left.tolist()) & set(right.tolist())
    positions = np.flatnonzero([value in shared for value in left.tolist()])
    return _align(
        left[positions],
        right[np.flatnonzero([value in shared for value in right.tolist()])],
        positions,
    )


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix of two arrays."""
    length = min(len(left), len(right))
    mismatches = left[:length] != right[:length]
    return int(mismatches.argmax()) if mismatches.any() else length


def _align(left: np.ndarray, right: np.ndarray, positions: np.ndarray) -> list[int]:
    """Match the common prefix and suffix, which fully cover most pages, then recursively bisect the remainder."""
    prefix_len = common_prefix_length(left, right)
    suffix_len = common_prefix_length(left[prefix_len:][::-1], right[prefix_len:][::-1])
    prefix = positions[:prefix_len]
    middle = positions[prefix_len : len(left) - suffix_len]
    suffix = positions[len(left) - suffix_len :]
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if not len(left) or not len(right):
        matched = []
    elif len(left) == 1:
        matched = middle.tolist() if left[0] in right else []
    else:
        half = len(left) // 2
        split = np.argmax(
            _compute_lcs_lengths(left[:half], right)
            + _compute_lcs_lengths(left[half:][::-1], right[::-1])[::-1]
        )
        matched = _align(left[:half], right[:split], middle[:half]) + _align(
            left[half:], right[split:], middle[half:]
        )
    return prefix.tolist() + matched + suffix.tolist()


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths
