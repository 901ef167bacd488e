"""Cluster similar texts within a tile, a bounded group of texts that one task holds in memory."""

import numpy as np

from watchtally.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from watchtally.llm.minhash import Scheme


class Tile:
    """The shingle sets of a group of texts, with an inverted index of their MinHash signatures."""

    def __init__(self, shingle_sets: Ragged, scheme: Scheme):
        self._scheme = scheme
        self._signatures = scheme.signatures(shingle_sets)
        order = np.argsort(self._signatures, axis=None)
        values = self._signatures.ravel()[order]
        self._posted = order // scheme.coordinates
        self._list_starts = np.searchsorted(values, self._signatures, "left")
        self._list_sizes = (
            np.searchsorted(values, self._signatures, "right") - self._list_starts
        )
        self._sets = shingle_sets
        self._sizes = shingle_sets.sizes

    def merge_classes(self, labels: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Merge each probe's cluster with those of similar texts, keeping the smallest label."""
        labels = labels.copy()
        not_probed = np.ones(len(labels), bool)
        for probe in probes:
            not_probed[probe] = False
            eligible = not_probed & (labels != labels[probe])
            if eligible.any():
                similar = self._confirmed(probe, self._matches(probe, eligible))
                labels_to_merge = labels[np.append(similar, probe)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _matches(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Find eligible texts with enough collisions, using skip merging (Li, Lu and Lu 2008).

        Only the probe's shortest posting lists are merged. The long lists are skipped, then
        checked only for the candidates found in the short ones.
        """
        by_size = np.argsort(self._list_sizes[probe])
        merged = by_size[: self._scheme.prefix]
        skipped = by_size[self._scheme.prefix :]
        postings = concat_ranges(
            self._list_starts[probe, merged], self._list_sizes[probe, merged]
        )
        collisions = np.bincount(self._posted[postings], minlength=len(eligible))
        candidates = np.flatnonzero(eligible & (collisions > 0))
        skipped_collisions = (self._signatures[candidates] == self._signatures[probe])[
            :, skipped
        ].sum(axis=1)
        return candidates[
            collisions[candidates] + skipped_collisions >= self._scheme.min_matches
        ]

    def _confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact shingle similarity to the probe meets the threshold."""
        shingles, offsets = self._sets
        probe_set = shingles[offsets[probe] : offsets[probe + 1]]
        sizes = self._sizes[candidates]
        candidate_sets = shingles[concat_ranges(offsets[candidates], sizes)]
        is_shared = (
            probe_set.take(np.searchsorted(probe_set, candidate_sets), mode="clip")
            == candidate_sets
        )
        overlaps = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[self._scheme.is_enough(overlaps, len(probe_set), sizes)]
