"""Lattice of all possible segmentations of text into pieces from a SentencePiece vocabulary."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from spoolway.llm.support.arrays import as_lists, code_points
from spoolway.operators.batches import lengths_to_bounds, raw_bytes

# Separates fragments. It is one past the maximum Unicode code point, so no piece can contain it.
_SEPARATOR_CODE_POINT = 0x110000
# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """A model's pieces as arrays, with the word boundary marker replaced by a plain space.

    ``scores`` has one entry per id, plus a "no piece" sentinel. ``steps`` lists the trie transitions: transition
    ``i`` encodes a state and a character, and leads to state ``i + 1``, where piece ``reached[i]`` ends.
    ``joins`` indicates whether two bytes can be adjacent within a piece or a character.
    """

    surfaces: pa.Array
    scores: np.ndarray
    steps: pa.Array
    reached: np.ndarray
    joins: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int

    @staticmethod
    def load(model_path: str) -> Vocabulary:
        """Load a lossless model: one with byte fallback whose normaliser only escapes spaces and adds a dummy prefix."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if model.unk_id() in byte_ids or model.normalize(" ﬁ  A\t") != "▁▁ﬁ▁▁A\t":
            raise ValueError(
                f"{model_path} normalises text or lacks byte fallback, so it cannot restore a text"
            )
        vocab_size = model.get_piece_size()
        surfaces = [b""] * vocab_size
        scores = np.full(vocab_size + 1, -np.inf)
        pieces = {}
        for piece_id in range(vocab_size):
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(model.id_to_piece(piece_id)[3:5])
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                pieces[piece_id] = model.id_to_piece(piece_id).replace("▁", " ")
                surfaces[piece_id], scores[piece_id] = pieces[
                    piece_id
                ].encode(), model.get_score(piece_id)
        scores[model.unk_id()] = scores[list(pieces)].min() - _UNKNOWN_PENALTY
        surfaces[model.unk_id()] = "�".encode()
        transitions, piece_ids = _build_trie(pieces, vocab_size)
        return Vocabulary(
            pa.array(surfaces),
            scores,
            transitions,
            piece_ids,
            _build_adjacency_table(surfaces),
            byte_ids,
            model.unk_id(),
        )


def _build_trie(
    pieces: dict[int, str], no_piece_id: int
) -> tuple[pa.Array, np.ndarray]:
    transitions: dict[int, int] = {}
    terminals = {}
    for piece_id, piece in pieces.items():
        state = 0
        for char in piece:
            state = transitions.setdefault(
                state * (_SEPARATOR_CODE_POINT + 1) + ord(char), len(transitions) + 1
            )
        terminals[state - 1] = piece_id
    piece_ids = np.full(len(transitions), no_piece_id, np.min_scalar_type(no_piece_id))
    piece_ids[list(terminals)] = list(terminals.values())
    return pa.array(list(transitions), pa.int64()), piece_ids


def _build_adjacency_table(surfaces: list[bytes]) -> np.ndarray:
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, 0x80:0xC0] = True
    data = np.frombuffer(b"\xff".join(surfaces), np.uint8)
    adjacency[data[:-1], data[1:]] = True
    return adjacency.ravel()


class Lattice:
    """Segmentation lattices for a batch of non-empty fragments, with their forward Viterbi scores.

    There is a node after each character, plus a start node per fragment. For each fragment,
    ``scores`` holds the score of the best path and ``regrets`` its margin over the second-best path.
    """

    def __init__(self, vocabulary: Vocabulary, fragments: pa.Array):
        self._vocabulary = vocabulary
        self._data, self._byte_bounds = raw_bytes(fragments)
        lengths = pc.utf8_length(fragments.view(pa.string())).to_numpy()
        self._chars = np.insert(
            code_points(self._data), lengths_to_bounds(lengths), _SEPARATOR_CODE_POINT
        )
        self._starts = lengths_to_bounds(lengths + 1)[:-1]
        self._ends = self._starts + lengths
        self._pieces = self._edges()
        self._forward, self._best_step, margins = self._viterbi()
        self.scores, self.regrets = self._forward[self._ends], margins[self._ends]

    def best_paths(self) -> pa.ListArray:
        """Return the token ids of each fragment's best path, using byte fallback for unknown characters."""
        best_ids = np.full(len(self._chars), -1, np.int32)
        nodes = self._ends
        while len(nodes):
            piece_lengths = self._best_step[nodes]
            best_ids[nodes] = self._pieces[nodes, piece_lengths - 1]
            nodes = nodes - piece_lengths
            nodes = nodes[self._chars[nodes] != _SEPARATOR_CODE_POINT]
        is_char_start = (self._data & 0xC0) != 0x80
        ids = best_ids[self._chars != _SEPARATOR_CODE_POINT][
            np.cumsum(is_char_start) - 1
        ]
        is_unknown = ids == self._vocabulary.unknown_id
        ids[is_unknown] = self._vocabulary.byte_ids[self._data[is_unknown]]
        emits_token = is_unknown | (is_char_start & (ids >= 0))
        return as_lists(
            lengths_to_bounds(emits_token)[self._byte_bounds], ids[emits_token]
        )

    def runners_up(
        self, fragments: list[int], limit: int
    ) -> Iterator[tuple[float, dict[int, list[int]]]]:
        """Yield up to ``limit`` next-best paths through a sequence of fragments, using backward A* search.

        Each result holds the score loss versus the best path and the token ids of differing fragments, keyed by position.
        Partial paths are ranked by their own score plus the forward score of their current node. This heuristic
        is exact, so paths complete in score order and the queue can be pruned to the number still needed.
        """
        end_nodes = self._ends[fragments].tolist()
        tiebreaker = count()
        queue = [(0.0, 0, len(end_nodes) - 1, end_nodes[-1], None, frozenset())]
        while queue and limit:
            loss, _, position, node, path, changed = queue.pop(0)
            if self._chars[node] != _SEPARATOR_CODE_POINT:
                for edge_loss, length, ids in self._ways_into(node):
                    next_changed = (
                        changed
                        if length == self._best_step[node]
                        else changed | {position}
                    )
                    insort(
                        queue,
                        (
                            loss + edge_loss,
                            -next(tiebreaker),
                            position,
                            node - length,
                            (position, ids, path),
                            next_changed,
                        ),
                    )
                del queue[limit + 1 :]
            elif position:
                queue.insert(
                    0,
                    (
                        loss,
                        -next(tiebreaker),
                        position - 1,
                        end_nodes[position - 1],
                        path,
                        changed,
                    ),
                )
            elif changed:
                limit -= 1
                yield loss, _reconstruct_path(path, changed)

    def _ways_into(self, node: int) -> Iterator[tuple[float, int, list[int]]]:
        """Yield each incoming edge of a node as its score loss versus the best edge, its length and its token ids."""
        vocabulary = self._vocabulary
        forward = self._forward
        no_piece_id = len(vocabulary.scores) - 1
        for length, piece_id in enumerate(self._pieces[node].tolist(), 1):
            if piece_id != no_piece_id:
                loss = forward.item(node) - (
                    forward.item(node - length) + vocabulary.scores.item(piece_id)
                )
                is_known = piece_id != vocabulary.unknown_id
                ids = (
                    [piece_id]
                    if is_known
                    else vocabulary.byte_ids[
                        list(chr(self._chars[node]).encode())
                    ].tolist()
                )
                yield loss, length, ids

    def _edges(self) -> np.ndarray:
        """Traverse the trie from all positions at once. Entry (node, n - 1) is the n-character piece ending at node."""
        vocabulary, columns = self._vocabulary, []
        no_piece_id = len(vocabulary.scores) - 1
        nodes = np.arange(len(self._chars))
        states = np.zeros(len(self._chars), np.int64)
        while len(nodes):
            transitions = (
                pc.index_in(
                    states * (_SEPARATOR_CODE_POINT + 1) + self._chars[nodes],
                    vocabulary.steps,
                )
                .fill_null(-1)
                .to_numpy()
            )
            nodes = nodes[transitions >= 0]
            transitions = transitions[transitions >= 0]
            columns.append(
                np.full(len(self._chars), no_piece_id, vocabulary.reached.dtype)
            )
            columns[-1][nodes] = vocabulary.reached[transitions]
            nodes = nodes + 1
            states = transitions.astype(np.int64) + 1
        columns[0][columns[0] == no_piece_id] = vocabulary.unknown_id
        return np.stack(columns, axis=1)

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass on all fragments, one character at a time. Ties go to the shorter final piece."""
        node_count, max_length = self._pieces.shape
        forward = np.zeros(node_count)
        best_lengths = np.zeros(node_count, np.int16)
        margins = np.full(node_count, np.inf)
        nodes = self._starts + 1
        depth = 1
        lengths = np.arange(1, max_length + 1)[:, None]
        while len(nodes):
            path_scores = (
                forward[nodes - lengths[:depth]]
                + self._vocabulary.scores[self._pieces[nodes, :depth].T]
            )
            best_index = (path_scores.argmax(axis=0), np.arange(len(nodes)))
            best_scores = path_scores[best_index]
            piece_lengths = best_index[0] + 1
            path_scores[best_index] = -np.inf
            forward[nodes], best_lengths[nodes] = best_scores, piece_lengths
            margins[nodes] = np.minimum(
                best_scores - path_scores.max(axis=0), margins[nodes - piece_lengths]
            )
            nodes = nodes[self._chars[nodes + 1] != _SEPARATOR_CODE_POINT] + 1
            depth = depth + 1
        return forward, best_lengths, margins


def _reconstruct_path(
    path: tuple | None, positions: frozenset[int]
) -> dict[int, list[int]]:
    ids_by_position = {position: [] for position in sorted(positions)}
    while path:
        position, ids, path = path
        if position in ids_by_position:
            ids_by_position[position] += ids
    return ids_by_position
