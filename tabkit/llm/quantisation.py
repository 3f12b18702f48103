"""Encode vectors as binary codes by iterative quantisation (ITQ) and split them into hash keys.

The codes follow Gong and Lazebnik, "Iterative Quantization" (2011), and the hash tables follow
Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Two
codes always share a key if their Hamming distance is less than the number of tables, and usually
do at much larger distances too.
"""

from dataclasses import dataclass

import numpy as np

BITS_PER_ROTATION = 64
MAX_TABLES = 64

_ITERATIONS = 20
_TRIALS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Encodes the signs of (vector - mean) @ projection as `n_tables` keys of `key_bits` bits."""

    mean: np.ndarray
    projection: np.ndarray
    n_tables: int
    key_bits: int

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Return one hash key per table for each unit vector."""
        bits = (units - self.mean) @ self.projection > 0
        substrings = bits.reshape(len(units), self.n_tables, self.key_bits)
        return substrings @ (1 << np.arange(self.key_bits))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows as doubles, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that minimises the binary quantisation error of centred points.

    Starts from a random rotation, then alternates between assigning the nearest hypercube vertices
    and solving the orthogonal Procrustes problem. This balances the variance across bits.
    """
    rotation, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        u, _, vh = np.linalg.svd(points.T @ np.copysign(1.0, points @ rotation))
        rotation = u @ vh
    return rotation


def fit_quantiser(
    units: np.ndarray, max_key_bits: int, min_cosine: float, recall: float, seed: int
) -> Quantiser:
    """Fit a quantiser with the widest keys and fewest tables that reach `recall` at `min_cosine`.

    Half the sample trains the rotations. Each yields BITS_PER_ROTATION bits, so longer codes use
    several with different initialisations. The other half validates recall on synthetic pairs with
    similarity `min_cosine`. If no width qualifies, a single empty key forces all-pairs comparison.
    """
    rng = np.random.default_rng(seed)
    units = rng.permutation(units)
    train = units[: (len(units) + 1) // 2]
    validation = units[len(units) // 2 :]
    mean = train.mean(axis=0)
    components = (
        np.linalg.svd(train - mean, full_matrices=False).Vh[:BITS_PER_ROTATION].T
    )
    anchors = rng.choice(validation, _TRIALS)
    pairs = np.stack(
        [anchors, _rotate_toward(anchors, rng.choice(units, _TRIALS), min_cosine, rng)]
    )
    points = (train - mean) @ components
    pairs = (pairs - mean) @ components

    rotations = []
    bit_matches = np.empty((_TRIALS, 0), bool)
    for key_bits in range(max_key_bits, 0, -1):
        has_key_match = np.zeros(_TRIALS, bool)
        # With more tables than distinct keys, comparing all pairs would be cheaper.
        for n_tables in range(1, min(MAX_TABLES, 2**key_bits - 1) + 1):
            while bit_matches.shape[1] < (code_bits := n_tables * key_bits):
                rotations.append(fit_rotation(points, rng))
                bit_matches = np.hstack(
                    [bit_matches, np.equal(*(pairs @ rotations[-1] > 0))]
                )
            has_key_match |= bit_matches[:, code_bits - key_bits : code_bits].all(
                axis=1
            )
            if has_key_match.mean() >= recall:
                projection = components @ np.hstack(rotations)[:, :code_bits]
                return Quantiser(mean, projection, n_tables, key_bits)
    return Quantiser(mean, components[:, :0], n_tables=1, key_bits=0)


def _rotate_toward(
    anchors: np.ndarray, targets: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each anchor toward its target, perturbing it in a direction in which the data vary."""
    jittered_targets = targets + 1e-6 * rng.normal(size=targets.shape)
    orthogonal = unit_vectors(
        jittered_targets - np.vecdot(jittered_targets, anchors)[:, None] * anchors
    )
    return cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
