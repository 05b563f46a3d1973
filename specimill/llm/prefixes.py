"""K-wise prefix filtering (Wang et al., 2016): any two similar sets share at least one signature.

Tokens are sorted by ascending frequency. If two sets overlap in ``o`` tokens, their first ``j``
common tokens are among the first ``size - o + j`` of each. If the first common token is rare, it is
a signature on its own. Otherwise all common tokens are frequent, and a single token would generate
too many candidates. Frequent tokens are therefore hashed into ``m`` classes and the prefix is
extended to ``j = m * (k - 1) + 1``. Some class must then contain ``k`` common tokens, so every
combination of ``k`` tokens within a class is a signature. ``m`` grows with the size of the smaller
set of a pair, in powers of two, which keeps the number of combinations linear in the set size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from specimill.llm.shingles import HASH_MULTIPLIER

_PREFIX_TOKENS_PER_CLASS = 3


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for sets with a Jaccard similarity of at least ``percent`` percent.

    A token is rare if it occurs in at most ``rare_limit`` sets; other tokens are indexed in
    combinations of ``combination_size``. Only ``percent`` affects which pairs are found.
    """

    percent: int = 75
    rare_limit: int = 16
    combination_size: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.combination_size < 1:
            raise ValueError(
                "percent must be 1 to 100, and combination_size at least 1"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-self.percent * size // 100)

    def signatures(
        self, size: int, shared: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and the *reach* (largest matchable set size) of each.

        ``shared`` holds those of its ``size`` tokens that also occur in other sets, in global order.
        Two similar sets share a signature whose reach in each set is at least the other's size.
        """
        min_overlap = self.least_overlap(size)
        num_rare = int(np.searchsorted(frequencies, self.rare_limit, side="right"))
        rare_prefix = shared[: max(0, min(num_rare, len(shared) - min_overlap + 1))]
        signatures = [rare_prefix]
        overlaps = [len(shared) - np.arange(len(rare_prefix))]

        frequent = shared[num_rare:]
        if len(frequent) >= min_overlap:
            for exponent in range(min_overlap.bit_length() - 1, size.bit_length()):
                num_classes, k = self._classes_for(1 << exponent)
                prefix_overlap = num_classes * (k - 1) + 1
                prefix = frequent[: len(frequent) - min_overlap + prefix_overlap]
                hashes, last_pos = _hash_combinations(prefix, num_classes, k)
                signatures.append(hashes * HASH_MULTIPLIER + np.uint64(exponent))
                overlaps.append(
                    len(frequent) - np.maximum(0, last_pos + 1 - prefix_overlap)
                )

        max_overlap = np.concatenate(overlaps)
        reach = (
            (100 + self.percent) * max_overlap - self.percent * size
        ) // self.percent
        return np.concatenate(signatures), reach

    def _classes_for(self, smaller_size: int) -> tuple[int, int]:
        """Return ``(m, k)``, reducing ``k`` for tiny sets that may share too few tokens."""
        prefix_length = smaller_size - self.least_overlap(smaller_size)
        num_classes = max(1, prefix_length // _PREFIX_TOKENS_PER_CLASS)
        max_k = (self.least_overlap(smaller_size) - 1) // num_classes + 1
        return num_classes, min(self.combination_size, max_k)


def _hash_combinations(
    tokens: np.ndarray, num_classes: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last token position of each ``k``-token combination within a class."""
    class_ids = (tokens % np.uint64(num_classes)).astype(np.int64)
    order = np.argsort(class_ids, kind="stable")
    grouped = tokens[order]
    class_end = np.cumsum(np.bincount(class_ids))[class_ids[order]]

    hashes, last_pos = grouped, np.arange(len(tokens))
    for _ in range(k - 1):
        num_choices = class_end[last_pos] - last_pos - 1
        last_pos = np.repeat(
            class_end[last_pos] - np.cumsum(num_choices), num_choices
        ) + np.arange(num_choices.sum())
        hashes = np.repeat(hashes, num_choices) * HASH_MULTIPLIER + grouped[last_pos]
    return hashes, order[last_pos]
