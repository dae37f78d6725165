"""Cross-polytope hashing with multiprobe (Andoni et al., "Practical and Optimal LSH for Angular Distance").

Each hash rotates a vector and returns the nearest signed axis. Three rounds of random sign flips
and fast Hadamard transforms approximate a random rotation. A table concatenates several hashes
into a bucket id, and each vector also probes the next-closest buckets.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

ROTATION_STEPS = 3
# Short vectors are padded to this dimension, below which Hadamard rotations are far from random.
MIN_PADDED_DIM = 64
BUCKET_SIZE = 64
CALIBRATION_PAIRS = 2000
SKETCH_BITS = 128


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """Hash functions for vectors of a given dimension. ``axes`` is the number of axes for each hash in a table."""

    width: int
    axes: tuple[int, ...]
    tables: int
    probes: int
    seed: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe, indexed by vector, table and rank. Rank 0 is the vector's own bucket.

        Only element-wise arithmetic is used, so the result does not depend on how vectors are batched.
        """
        padded = self._padded(vectors)
        return np.stack(
            [self._probe(padded, table) for table in range(self.tables)], axis=1
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return the signs of ``SKETCH_BITS`` rotated coordinates per vector, packed into 64-bit words."""
        padded = self._padded(vectors)
        rng = np.random.default_rng([self.seed, SKETCH_BITS, 1])
        rotated = np.concatenate(
            [self._rotated(padded, rng) for _ in range(0, SKETCH_BITS, self.width)]
        )
        return np.ascontiguousarray(
            np.packbits(rotated[:SKETCH_BITS].T > 0, axis=1)
        ).view(np.int64)

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        padded = np.zeros((self.width, len(vectors)))
        padded[: vectors.shape[1]] = scale_by_max_abs(vectors).T
        return padded

    def _rotated(self, columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        for signs in rng.choice([-1.0, 1.0], (ROTATION_STEPS, self.width, 1)):
            columns = hadamard_transform(columns * signs)
        return columns

    def _probe(self, padded: np.ndarray, table: int) -> np.ndarray:
        num_vectors = padded.shape[1]
        rng = np.random.default_rng([self.seed, table])
        buckets = np.zeros((num_vectors, 1), np.int64)
        costs = np.zeros((num_vectors, 1))
        for num_axes in self.axes:
            rotated = self._rotated(padded, rng)
            projections = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            vertices, gaps = self._cheapest(
                projections.max(axis=1, keepdims=True) - projections
            )
            combined = (
                buckets[:, :, None] * 2 * num_axes + vertices[:, None, :]
            ).reshape(num_vectors, -1)
            indices, costs = self._cheapest(
                (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(num_vectors, -1)
            )
            buckets = np.take_along_axis(combined, indices, axis=1)
        return buckets

    def _cheapest(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        return indices, np.take_along_axis(costs, indices, axis=1)


def plan_index(
    dim: int, count: int, threshold: float, recall: float, probes: int, seed: int
) -> CrossPolytopeIndex:
    """Size an index to keep buckets small and find pairs exactly at the threshold with probability ``recall``.

    The per-table collision probability is estimated from random pairs at exactly that angle.
    """
    padded_dim = max(MIN_PADDED_DIM, 1 << (dim - 1).bit_length())
    hash_bits = padded_dim.bit_length()
    full_hashes, extra_bits = divmod(
        max(hash_bits, (count // BUCKET_SIZE).bit_length()), hash_bits
    )
    axes = (padded_dim,) * full_hashes + (
        (1 << (extra_bits - 1),) if extra_bits else ()
    )
    base_index = CrossPolytopeIndex(padded_dim, axes, 1, probes, seed)

    left, orthogonal = np.random.default_rng(seed).normal(
        size=(2, CALIBRATION_PAIRS, max(dim, 2))
    )
    left = l2_normalize(left)
    orthogonal = l2_normalize(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
    left_buckets = base_index.buckets(left)[:, 0]
    right_buckets = base_index.buckets(right)[:, 0]
    collides = (left_buckets == right_buckets[:, :1]).any(axis=1) | (
        right_buckets == left_buckets[:, :1]
    ).any(axis=1)
    miss_rate = (np.count_nonzero(~collides) + 1) / (CALIBRATION_PAIRS + 2)
    return replace(
        base_index, tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
    )


def sketch_radius(threshold: float, recall: float) -> int:
    """Return the Hamming radius that covers the sketches of a pair at the threshold with probability ``recall``."""
    p_flip = math.acos(threshold) / math.pi
    pmf = [
        math.comb(SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (SKETCH_BITS - n)
        for n in range(SKETCH_BITS)
    ]
    return int(np.searchsorted(np.cumsum(pmf), recall))


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to each column. Column length must be a power of two."""
    dim, num_vectors = columns.shape
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dim, num_vectors)


def scale_by_max_abs(vectors: np.ndarray) -> np.ndarray:
    """Divide each row by its maximum absolute value to avoid overflow and underflow when squaring."""
    return vectors / np.abs(vectors).max(axis=1, keepdims=True)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    vectors = scale_by_max_abs(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
