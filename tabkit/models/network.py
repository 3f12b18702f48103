"""Shared neural network components: a flat weight vector, dropout and the Adam optimizer.

A flat vector can be broadcast, summed across tasks and stored in one array column.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np

# Adam's moment decay rates and numerical stability term (Kingma and Ba, 2015).
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-8


class Network(ABC):
    """A network architecture. Weights are passed in, so instances are small and immutable."""

    @property
    @abstractmethod
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Tensor shapes by name, in the order they are stored in the flat vector."""

    @property
    def size(self) -> int:
        return sum(map(math.prod, self.shapes.values()))

    def tensors(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Return named tensor views of a flat vector. Modifying a view modifies the vector."""
        views, start = {}, 0
        for name, shape in self.shapes.items():
            views[name] = vector[start : start + math.prod(shape)].reshape(shape)
            start += math.prod(shape)
        return views


def dropout_mask(rng: np.random.Generator | None, shape: tuple[int, ...], rate: float):
    """Return a mask that drops units with probability `rate`, scaled to keep the expected sum."""
    if not rate:
        return np.float32(1)
    return (rng.random(shape, np.float32) >= rate) * np.float32(1 / (1 - rate))


@dataclass
class AdamState:
    """Adam optimizer state. The rows of `values` are the weights, first moment and second moment."""

    values: np.ndarray
    steps: int = 0

    @classmethod
    def starting_from(cls, weights: np.ndarray) -> "AdamState":
        return cls(np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)]))

    @property
    def weights(self) -> np.ndarray:
        return self.values[0]

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update in place, as allocating model-sized arrays costs more than the math."""
        weights, first_moment, second_moment = self.values
        self.steps += 1
        update = gradient * (1 - BETA1)
        first_moment *= BETA1
        first_moment += update
        np.multiply(gradient, gradient, out=update)
        update *= 1 - BETA2
        second_moment *= BETA2
        second_moment += update

        # Apply both bias corrections to the scalars rather than the arrays.
        sqrt_correction = math.sqrt(1 - BETA2**self.steps)
        np.sqrt(second_moment, out=update)
        update += EPSILON * sqrt_correction
        np.divide(first_moment, update, out=update)
        update *= learning_rate * sqrt_correction / (1 - BETA1**self.steps)
        weights -= update
