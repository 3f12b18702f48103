"""Segmentation lattice of all possible tokenisations under a SentencePiece model.

Nodes are byte offsets and edges are pieces. Splitting at byte bigrams that occur in no piece turns
a text into a chain of independent segments, mostly words. Each distinct segment's lattice is built
once per batch, and operations are vectorised across segments.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tabkit.errors import InputError
from tabkit.llm.tasks import dictionary_encode_segments, concat_segments, concat_ranges

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Sentinel target for the last edge of a segment.
END = -1

# Vectorising is not worth it below this many segments, e.g. for one long run of a single letter.
_SMALL_SEGMENT_COUNT = 8
# Byte length of a UTF-8 character, indexed by its leading byte.
_CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])
# SplitMix64 generator constants.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class PieceVocabulary:
    """A model's pieces as bytes, with their log-probabilities and a lookup trie.

    Texts are not normalised and the model must have byte fallback, so decoding is lossless.
    Unigram scores are already log-probabilities. BPE models provide only ranks, which are
    converted to probabilities using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise InputError("the SentencePiece model must have byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        piece_bytes = {
            i: processor.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in normal_ids
        }
        self._build_trie(piece_bytes)
        piece_bytes |= {int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        self.spellings = pa.array(
            [piece_bytes.get(i, b"") for i in ids], pa.large_binary()
        )
        self.prefix = b" " if processor.normalize("a").startswith(SPACE_MARK) else b""

        scores = np.array([processor.get_score(i) for i in normal_ids])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        self.log_probs = np.full(len(ids), scores.min() - 10)
        self.log_probs[normal_ids] = scores

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes. Control pieces produce no output."""
        offsets = np.cumulative_sum(
            ids.value_lengths().fill_null(0), include_initial=True
        )
        texts = concat_segments(self.spellings.take(ids.flatten()), offsets)
        texts = pc.if_else(ids.is_valid(), texts, None)
        without_prefix = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), without_prefix, texts)

    def _build_trie(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the trie. State s on byte b moves to 1 + the index of s * 256 + b in `steps`."""
        transitions, piece_by_state = {}, {}
        self.adjoining = np.zeros(1 << 16, bool)
        for piece_id, piece in piece_bytes.items():
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
            self.adjoining[[a << 8 | b for a, b in zip(piece, piece[1:])]] = True
        self.steps = pd.Index(list(transitions))
        self.piece_at = np.array(
            [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)]
        )


class Path(NamedTuple):
    """One segmentation of a text: its lattice edges and their starting byte offsets."""

    edges: np.ndarray
    positions: np.ndarray


class Lattice:
    """Lattices for a batch of texts. Paths are sampled in proportion to probability ** `alpha`.

    Node n has edges `first_edge[n]` to `first_edge[n + 1]` (exclusive), longest first. Edge e emits
    `piece[e]` and spans `length[e]` bytes from `source[e]` to `target[e]`. `log_prob[e]` is its log
    transition probability; summing these along a path gives the path's log-probability.
    """

    def __init__(self, pieces: PieceVocabulary, texts: list[bytes], alpha: float):
        texts = [pieces.prefix + text if text else text for text in texts]
        self._text_bounds = np.cumsum([0, *map(len, texts)])
        joined = b"".join(texts)
        byte_values = np.frombuffer(joined, np.uint8)
        boundaries = np.ones(len(byte_values) + 1, bool)
        boundaries[1:-1] = ~pieces.adjoining[
            byte_values[:-1].astype(np.intp) << 8 | byte_values[1:]
        ]
        boundaries[self._text_bounds] = True
        boundaries = np.flatnonzero(boundaries)
        encoded = dictionary_encode_segments(joined, boundaries)

        sizes = pc.binary_length(encoded.dictionary).to_numpy()
        ends = np.cumsum(sizes)
        segment_bytes = np.frombuffer(
            encoded.dictionary.buffers()[2], np.uint8, count=sizes.sum()
        )
        self._segment_starts = boundaries[:-1]
        self._segment_nodes = (ends - sizes)[encoded.indices.to_numpy()]
        # Number of bytes from each node to the end of its segment.
        self._room = np.repeat(ends, sizes) - np.arange(len(segment_bytes))
        self._find_edges(pieces, segment_bytes)
        self._weigh_edges(alpha * pieces.log_probs[self.piece], ends, sizes)

    def random_paths(self, seeds: np.ndarray) -> list[Path]:
        """Sample one path per text. Each result depends only on the text and its seed."""
        n_segments = np.diff(self._segment_starts.searchsorted(self._text_bounds))
        seed_offsets = np.repeat(seeds - self._text_bounds[:-1], n_segments)
        nodes = self._segment_nodes
        positions = self._segment_starts
        sampled_edges = np.full(self._text_bounds[-1], -1, np.int32)
        while len(nodes) >= _SMALL_SEGMENT_COUNT:
            sampled_edges[positions] = edges = self._choose(
                nodes, _hash_to_uniform(seed_offsets + positions)
            )
            nodes = self.target[edges]
            active_idx = np.flatnonzero(nodes != END)
            nodes = nodes[active_idx]
            seed_offsets = seed_offsets[active_idx]
            positions = (positions + self.length[edges])[active_idx]
        for node, seed_offset, position in zip(nodes, seed_offsets, positions):
            offsets = np.arange(self._room[node])
            edges = self._choose(
                node + offsets, _hash_to_uniform(position + offsets + seed_offset)
            )
            lengths, offset = self.length[edges].tolist(), 0
            while offset < len(lengths):
                sampled_edges[position + offset] = edges[offset]
                offset += lengths[offset]
        positions = np.flatnonzero(sampled_edges >= 0)
        split_idx = positions.searchsorted(self._text_bounds[1:-1])
        edges = sampled_edges[positions].astype(np.intp)
        return list(
            map(Path, np.split(edges, split_idx), np.split(positions, split_idx))
        )

    def random_edge(self, node: int, random_value: float) -> int:
        """Sample an outgoing edge of `node` by inverse CDF, given a uniform random value."""
        edge = self.first_edge[node]
        while random_value >= self._chance_so_far[edge]:
            edge += 1
        return edge

    def _choose(self, nodes: np.ndarray, random_values: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node; the vectorised form of `random_edge`."""
        edges = self.first_edge[nodes]
        pending_idx = np.flatnonzero(random_values >= self._chance_so_far[edges])
        while len(pending_idx):
            edges[pending_idx] = next_edges = edges[pending_idx] + 1
            pending_idx = pending_idx[
                np.flatnonzero(
                    random_values[pending_idx] >= self._chance_so_far[next_edges]
                )
            ]
        return edges

    def _find_edges(self, pieces: PieceVocabulary, segment_bytes: np.ndarray) -> None:
        """Traverse the trie from all nodes at once, using byte fallback for unknown characters."""
        nodes = np.arange(len(segment_bytes))
        states = np.zeros(len(segment_bytes), np.intp)
        remaining_bytes = self._room
        in_vocabulary, matches = np.zeros(len(segment_bytes), bool), []
        while len(nodes):
            length = len(matches) + 1
            states = (
                pieces.steps.get_indexer(
                    states << 8 | segment_bytes[length - 1 :][nodes]
                )
                + 1
            )
            piece_ids = pieces.piece_at[states]
            matched_idx = np.flatnonzero(piece_ids >= 0)
            starts = nodes[matched_idx]
            matches.append((starts, piece_ids[matched_idx], length))
            in_vocabulary[starts[_CHARACTER_BYTES[segment_bytes[starts]] == length]] = (
                True
            )
            active_idx = np.flatnonzero(
                (states > 0) & (remaining_bytes[nodes] > length)
            )
            nodes = nodes[active_idx]
            states = states[active_idx]
        fallback_nodes = np.flatnonzero(~in_vocabulary)
        matches = [
            *reversed(matches),
            (fallback_nodes, pieces.byte_ids[segment_bytes[fallback_nodes]], 1),
        ]

        sources = np.concatenate([starts for starts, _, _ in matches])
        self.degree = np.bincount(sources, minlength=len(segment_bytes))
        self.first_edge = np.cumulative_sum(self.degree, include_initial=True)
        self.source = np.repeat(np.arange(len(segment_bytes)), self.degree)
        self.piece, self.length = np.empty((2, len(sources)), np.int32)
        write_offsets = self.first_edge.copy()
        for starts, piece_ids, length in matches:
            edges = write_offsets[starts]
            self.piece[edges], self.length[edges], write_offsets[starts] = (
                piece_ids,
                length,
                edges + 1,
            )
        self.target = np.where(
            self.length < remaining_bytes[self.source], self.source + self.length, END
        )

    def _weigh_edges(
        self, log_weights: np.ndarray, ends: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Compute edge probabilities with a backward pass that sums path weights to END."""
        log_beta = np.zeros(len(self.degree) + 1)
        distance = 1
        while len(ends) >= _SMALL_SEGMENT_COUNT:
            nodes = ends - distance
            degrees = self.degree[nodes]
            edges = concat_ranges(self.first_edge[nodes], degrees)
            edge_offsets = np.cumsum(degrees) - degrees
            scores = log_weights[edges] + log_beta[self.target[edges]]
            max_scores = np.maximum.reduceat(scores, edge_offsets)
            exp_scores = np.exp(scores - np.repeat(max_scores, degrees))
            log_beta[nodes] = max_scores + np.log(
                np.add.reduceat(exp_scores, edge_offsets)
            )
            ends = ends[sizes > distance]
            sizes = sizes[sizes > distance]
            distance = distance + 1
        for end, size in zip(ends.tolist(), sizes.tolist()):
            self._sum_one_by_one(
                range(end - distance, end - size - 1, -1), log_weights, log_beta
            )
        self.log_prob = log_weights + log_beta[self.target] - log_beta[self.source]

        self._chance_so_far = np.exp(self.log_prob)
        edges = self.first_edge[:-1]
        remaining = self.degree
        while len(active_idx := np.flatnonzero(remaining > 2)):
            edges = edges[active_idx] + 1
            remaining = remaining[active_idx] - 1
            self._chance_so_far[edges] += self._chance_so_far[edges - 1]
        self._chance_so_far[self.first_edge[1:] - 1] = np.inf

    def _sum_one_by_one(
        self, nodes: range, log_weights: np.ndarray, log_beta: np.ndarray
    ) -> None:
        first_edge, target, weight_view, beta_view = map(
            memoryview, (self.first_edge, self.target, log_weights, log_beta)
        )
        for node in nodes:
            scores = [
                weight_view[e] + beta_view[target[e]]
                for e in range(first_edge[node], first_edge[node + 1])
            ]
            max_score = max(scores)
            beta_view[node] = max_score + math.log(
                sum([math.exp(score - max_score) for score in scores])
            )


def _hash_to_uniform(counters: np.ndarray) -> np.ndarray:
    """Hash each 64-bit counter to a deterministic uniform value in [0, 1)."""
    bits = counters.view(np.uint64) * _GAMMA
    bits = (bits ^ bits >> 30) * _MIX_1
    bits = (bits ^ bits >> 27) * _MIX_2
    return (bits >> 11).view(np.int64) * 2.0**-53
