"""Sample lattice paths without replacement using A* search with Gumbel noise.

Perturbing every path's log-probability with Gumbel noise and taking the top k gives a sample
without replacement (Kool, van Hoof and Welling, "Stochastic Beams and Where to Find Them", 2019).
The noise is sampled top-down (Maddison, Tarlow and Minka, "A* Sampling", 2014): the priority of a
set of paths is its maximum perturbed value, which can be sampled from the set's total probability
alone. The path attaining that maximum is an ordinary random draw from the set, so the search
samples it directly and pushes all skipped alternatives onto the priority queue as a single entry.
"""

import math
from heapq import heappop, heappush
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np

from tabkit.llm.piece_lattice import END, Lattice, Path


class Sample(NamedTuple):
    """A path's piece ids, its log-probability, and its log-probability of inclusion in the top k."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _Branch(NamedTuple):
    """The set of paths that share the first `step` edges of `path` and then take `edge`."""

    path: Path
    step: int
    edge: int


class _Detours(NamedTuple):
    """The set of paths that share at least the first `step` edges of `path` before diverging.

    `rest[i]` is the log-probability of the path's suffix starting at edge i.
    """

    path: Path
    rest: np.ndarray
    step: int

    def log_mass(self) -> float:
        diverge_prob = -math.expm1(self.rest[self.step])
        return (
            self.rest[0] - self.rest[self.step] + math.log(diverge_prob)
            if diverge_prob > 0
            else -math.inf
        )


def sample_top_k(lattice: Lattice, rollouts: list[Path], seed: int) -> list[Sample]:
    """Sample `len(rollouts)` distinct paths, or all paths if fewer exist, in draw order.

    `rollouts` are independent random paths through the text; each is used to complete one sample.
    """
    rng = Random(seed)
    tiebreaker = count()
    heap = []
    samples = []

    def push(paths: _Branch | _Detours, priority: float) -> None:
        if priority > -math.inf:
            heappush(heap, (-priority, next(tiebreaker), paths))

    path, step, priority = rollouts[0], 0, _sample_gumbel(rng)
    while True:
        suffix_log_probs = np.zeros(len(path.edges) + 1)
        np.cumsum(lattice.log_prob[path.edges][::-1], out=suffix_log_probs[::-1][1:])
        samples.append((lattice.piece[path.edges], suffix_log_probs[0]))
        detours = _Detours(path, suffix_log_probs, step)
        push(
            detours,
            _truncate_gumbel(priority, detours.log_mass() + _sample_gumbel(rng)),
        )
        if len(samples) == len(rollouts) or not heap:
            break
        while isinstance((best := heappop(heap))[2], _Detours):
            for paths, subset_priority in _split(lattice, best[2], -best[0], rng):
                push(paths, subset_priority)
        priority, branch = -best[0], best[2]
        path = _complete_path(lattice, branch, rollouts[len(samples)], rng)
        step = branch.step + 1

    threshold = -heap[0][0] if heap else -math.inf
    return [
        Sample(ids, log_prob, _log_exceedance_prob(log_prob, threshold))
        for ids, log_prob in samples
    ]


def _split(
    lattice: Lattice, detours: _Detours, priority: float, rng: Random
) -> list[tuple[_Branch | _Detours, float]]:
    """Split `detours` into the branches at the next fork and the later detours, with priorities.

    One subset, sampled in proportion to its probability, inherits `priority`. The others get lower
    priorities.
    """
    path, suffix_log_probs, step = detours
    while lattice.degree[node := lattice.source[path.edges[step]]] == 1:
        step += 1
    later_detours = _Detours(path, suffix_log_probs, step + 1)
    subsets = [(later_detours, later_detours.log_mass())] + [
        (
            _Branch(path, step, edge),
            suffix_log_probs[0] - suffix_log_probs[step] + lattice.log_prob[edge],
        )
        for edge in range(lattice.first_edge[node], lattice.first_edge[node + 1])
        if edge != path.edges[step]
    ]
    argmax_subset, _ = max(subsets, key=lambda subset: subset[1] + _sample_gumbel(rng))
    return [
        (
            paths,
            (
                priority
                if paths is argmax_subset
                else _truncate_gumbel(priority, log_mass + _sample_gumbel(rng))
            ),
        )
        for paths, log_mass in subsets
    ]


def _complete_path(
    lattice: Lattice, branch: _Branch, rollout: Path, rng: Random
) -> Path:
    """Sample a path in `branch`: take random edges until reaching `rollout`, then reuse its suffix."""
    path, step, edge = branch
    edges = []
    positions = []
    position = path.positions[step]
    while True:
        edges.append(edge)
        positions.append(position)
        position += lattice.length[edge]
        suffix_start = rollout.positions.searchsorted(position)
        if (
            lattice.target[edge] == END
            or position in rollout.positions[suffix_start : suffix_start + 1]
        ):
            return Path(
                np.concatenate(
                    [path.edges[:step], edges, rollout.edges[suffix_start:]]
                ),
                np.concatenate(
                    [path.positions[:step], positions, rollout.positions[suffix_start:]]
                ),
            )
        edge = lattice.random_edge(lattice.target[edge], rng.random())


def _sample_gumbel(rng: Random) -> float:
    return -math.log(-math.log((rng.getrandbits(52) + 0.5) * 2.0**-52))


def _truncate_gumbel(upper_bound: float, gumbel: float) -> float:
    """Convert a Gumbel sample into one conditioned on being below `upper_bound`."""
    return min(upper_bound, gumbel) - math.log1p(math.exp(-abs(upper_bound - gumbel)))


def _log_exceedance_prob(log_prob: float, threshold: float) -> float:
    """Return the log-probability that `log_prob` plus Gumbel noise exceeds `threshold`."""
    margin = min(log_prob - threshold, 10.0)
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(margin)))
