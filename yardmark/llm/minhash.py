"""Task-local steps of near-duplicate detection: computing MinHash sketches and linking documents within a tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from yardmark.llm.tasks import split_batches

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for MinHash LSH near-duplicate detection.

    Documents are linked if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    A pair is a candidate if any of ``bands`` bands of ``band_rows`` hashes matches; by default a pair exactly
    at the threshold is missed 5 times in a million. Signatures are compared ``batch_hashes`` hashes at a time,
    and a pair is pruned once the posterior probability of a link is below ``miss_probability``. A task holds two
    blocks at once, each limited to about ``block_rows`` documents or ``block_shingles`` shingles; neither limit
    affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    batch_hashes: int = 32
    miss_probability: float = 1e-6
    block_rows: int = 128
    block_shingles: int = 1 << 18


def min_required_matches(n_hashes: int, settings: MinHashSettings) -> int:
    """Return how many of ``n_hashes`` compared hashes must match for a pair to remain a candidate.

    With a uniform prior, ``m`` matches give the similarity a Beta(m + 1, n_hashes - m + 1) posterior. Its
    mass above the threshold is the probability of at most ``m`` successes in ``n_hashes + 1`` trials at the
    threshold (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
    """
    trials = n_hashes + 1
    threshold = settings.min_percent / 100
    pmf = (
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(n_hashes)
    )
    return sum(posterior < settings.miss_probability for posterior in accumulate(pmf))


class MinHasher:
    """Hash functions and pruning bounds for the given settings. Signatures store 16 bits of each minimum hash."""

    HASH_BYTES = 2

    def __init__(self, settings: MinHashSettings):
        self.settings = settings
        n_hashes = settings.bands * settings.band_rows
        self._multipliers = np.random.default_rng(0).integers(
            1 << 32, size=n_hashes, dtype=np.uint32
        ) | np.uint32(1)
        ends = [
            min(start + settings.batch_hashes, n_hashes)
            for start in range(0, n_hashes, settings.batch_hashes)
        ]
        self._batches = [
            (start, end, min_required_matches(end, settings))
            for start, end in zip([0, *ends], ends)
        ]

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the distinct word n-grams, lowercasing ASCII only. A text with fewer than n words is one shingle."""
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.settings.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's ``shingles``."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes
        for offset in range(1, min(self.settings.shingle_words, len(words))):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
        hashes = np.sort(hashes ^ (hashes >> np.uint64(32)))
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        seeds = hashes.astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(seeds), _SHINGLE_BATCH_SIZE):
            permuted = (
                seeds[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes >> np.uint32(1)).astype("<u2")

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with ``n_shingles``, a ``digest`` of the full shingle set, and its MinHash ``signature``."""
        for batch in split_batches(batches, "text"):
            shingle_sets = [
                self.shingle_hashes(text) for text in batch["text"].to_pylist()
            ]
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "digest", pa.array(map(xxh3_128_digest, shingle_sets), pa.binary())
                )
                .append_column(
                    "signature",
                    pa.array(
                        [self.signature(hashes).tobytes() for hashes in shingle_sets]
                    ),
                )
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each text into one row per shingle, with ``doc_id`` and the ``shingle`` hash."""
        for batch in split_batches(batches, "text"):
            shingle_sets = [
                self.shingle_hashes(text) for text in batch["text"].to_pylist()
            ]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shingle": np.concatenate(shingle_sets).view(np.int64),
                }
            )

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` for ``row`` that pass pruning on every batch of hashes, most similar first."""
        matches = np.zeros(len(candidates), np.int64)
        for start, end, min_matches in self._batches:
            if not len(candidates):
                break
            matches += (
                signatures[candidates, start:end] == signatures[row, start:end]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Verify the candidate pairs in a tile, and return each merged ``label`` with its ``root``.

        Rows with the same ``label`` are already connected, and connected rows are never compared again.
        A component's root is the label of its ``leads`` row if it has one, otherwise its lowest label. If
        ``band`` is set, pairs that match in an earlier band are skipped, as that band's tile handles them.
        """
        tile = tile.sort_by([("leads", "descending"), ("label", "ascending")])
        labels = tile["label"].to_numpy()
        band = tile["band"][0].as_py()
        n_rows = tile.num_rows
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), "<u2"
        ).reshape(n_rows, -1)
        weights = np.cumprod(np.full(self.settings.band_rows, _HASH_MULTIPLIER))
        band_keys = signatures.reshape(n_rows, self.settings.bands, -1) @ weights
        _, first_rows, label_codes = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots, shingle_cache = first_rows[label_codes], {}

        def is_near_duplicate(*rows: int) -> bool:
            shingle_cache.update(
                {
                    i: self.shingles(tile["text"][i].as_py())
                    for i in rows
                    if i not in shingle_cache
                }
            )
            left, right = (shingle_cache[i] for i in rows)
            n_shared = len(left & right)
            return 100 * n_shared >= self.settings.min_percent * (
                len(left) + len(right) - n_shared
            )

        for row in range(n_rows - 1):
            unconnected = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
            band_matches = band_keys[unconnected] == band_keys[row]
            is_candidate = (
                band_matches.any(axis=1)
                if band is None
                else band_matches.argmax(axis=1) == band
            )
            for candidate in self.survivors(
                signatures, row, unconnected[is_candidate]
            ).tolist():
                if roots[candidate] != roots[row] and is_near_duplicate(row, candidate):
                    roots[roots == max(roots[row], roots[candidate])] = min(
                        roots[row], roots[candidate]
                    )
                    del shingle_cache[candidate]
            shingle_cache.pop(row, None)
        merged_rows = first_rows[roots[first_rows] != first_rows]
        return pa.table(
            {"label": labels[merged_rows], "root": labels[roots[merged_rows]]}
        )
