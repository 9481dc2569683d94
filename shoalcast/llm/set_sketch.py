"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch of a set.

Each element generates an exponentially distributed value per register. A register stores the
minimum, quantized on a logarithmic scale with base `BASE`. The probability that two sets match in a
register approximates their Jaccard similarity. The sketch of a union is the register-wise maximum.
"""

from __future__ import annotations

import numpy as np

# These parameters let 16-bit registers support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sketch(hashes: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated 64-bit element hashes.

    Each element generates ascending values with exponential spacings and assigns each to a random
    register. It stops early once it exceeds all of its set's current minima, so a set of n elements
    with m registers needs about n + m log m samples instead of n * m.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_ids = np.arange(len(sizes)).repeat(sizes)
    last_values, n_samples = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = np.arange(
            n_samples + 1, n_samples + 2 + n_samples // 2, dtype=np.uint64
        )[:, None]
        random_bits = splitmix64(hashes + steps * _GOLDEN_RATIO)
        spacings = -np.log(((random_bits >> 32) + 0.5) / 2**32) / (RATE * n_registers)
        values = last_values + spacings.cumsum(axis=0)
        register_idx = ((random_bits & 0xFFFFFFFF) * n_registers >> 32).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + register_idx).ravel(),
            values.ravel(),
        )
        active = values[-1] < minima.max(axis=1)[set_ids]
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
        n_samples += len(steps)
    return np.floor(1 - np.log(minima) / np.log(BASE)).clip(0, 2**16 - 1).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(left, right)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of one non-empty set to each other set.

    With u and v the two set sizes as fractions of their sum, a register is higher, lower or equal
    with probabilities u - vJ, v - uJ and J, up to an error of (BASE - 1) / 4. The derivative of the
    likelihood of the three counts is zero at the smaller root of a quadratic in J.
    """
    n_higher = np.count_nonzero(registers > other_registers, axis=1)
    n_lower = np.count_nonzero(registers < other_registers, axis=1)
    n_equal = len(registers) - n_higher - n_lower
    u = size / (size + other_sizes)
    v = 1 - u
    u_term = u**2 * (n_equal + n_lower)
    v_term = v**2 * (n_equal + n_higher)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * n_higher * n_lower * (u * v) ** 2
    )
    return (u_term + v_term - sqrt_discriminant) / (2 * len(registers) * u * v)
