"""Shuffle-free column functions for SentencePiece encoding, n-best segmentation and decoding.

A piece cannot span a byte pair that occurs in no piece, so splitting a text at such pairs yields independent
fragments, mostly words. Each batch builds a lattice over its distinct fragments only. The best segmentation
of a text concatenates the best path of each fragment. The n best can differ from it only in the n - 1 fragments
whose second-best paths have the smallest score loss, so the A* search is restricted to those.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spoolway.llm.lattice import Lattice, Vocabulary
from spoolway.llm.support.arrays import as_lists, make_text_udf
from spoolway.llm.support.expressions import let
from spoolway.operators.batches import as_binary, lengths_to_bounds, raw_bytes

_SLICE_BYTES = 2 << 20
_WORD_MARK = "▁"
# A Unicode noncharacter, so it occurs in no piece. It separates the encoder's dummy prefix space from the fragment.
_SENTINEL_CHAR = "\U0010ffff"
_ENCODED_SCHEMA = """ids array<int>, score double,
    alternatives array<struct<score:double,edits:array<struct<start:int,end:int,ids:array<int>>>>>"""
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)


class PieceTokenizer:
    """Tokenizes text by maximizing the sum of the piece scores in the model file.

    For a unigram model this matches SentencePiece. BPE scores are negated merge ranks, so the best path can
    differ from the result of BPE merging, though any SentencePiece decoder can still decode it.
    ``standard_ids`` returns SentencePiece's own output for either model type, as a trained language model expects.

    Encoding is lossless: a literal ``▁`` uses byte fallback. Null input returns null, an empty
    text has no ids, and texts are never truncated. Each result depends only on its text, including
    tie-breaking. The model file is read on the driver, and its vocabulary is broadcast.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._shared = spark.sparkContext.broadcast(tuple(Vocabulary.load(model_path)))
        self._model_file = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode(self, text: Column, n_best: int = 1, verify: bool = False) -> Column:
        """Return a struct of the best segmentation's ``ids`` and ``score``, and up to ``n_best - 1`` ``alternatives``.

        Alternatives are ordered best first. Each has a ``score`` and a list of ``edits``, whose ``ids`` replace
        the slice ``start:end`` of the best ids. Use ``expand_segmentations`` to get the full id sequences.

        With ``verify``, the same task decodes the best ids, and ``round_trip`` reports whether they restore the text.
        """
        if n_best < 1:
            raise ValueError("n_best must be positive")
        vocab_broadcast = self._shared

        def encode_batch(texts: pa.Array) -> pa.Array:
            vocabulary = Vocabulary(*vocab_broadcast.value)
            batch = _SegmentedBatch(vocabulary, texts)
            fields = {
                "ids": batch.ids(),
                "score": batch.scores,
                "alternatives": batch.alternatives(n_best - 1),
            }
            if verify:
                fields["round_trip"] = pc.equal(
                    _decode_ids(vocabulary, fields["ids"]), texts.cast(pa.binary())
                )
            return pa.StructArray.from_arrays(
                list(fields.values()), list(fields), mask=texts.is_null()
            )

        return_type = (
            f"{_ENCODED_SCHEMA}, round_trip boolean" if verify else _ENCODED_SCHEMA
        )
        return make_text_udf(encode_batch, return_type, _SLICE_BYTES)(
            F.make_valid_utf8(text)
        )

    def count(self, text: Column) -> Column:
        """Return the number of tokens in the best segmentation."""
        vocab_broadcast = self._shared

        def count_tokens(texts: pa.Array) -> pa.Array:
            counts = np.diff(
                _SegmentedBatch(Vocabulary(*vocab_broadcast.value), texts).id_bounds
            )
            return pc.if_else(texts.is_valid(), counts, None)

        return make_text_udf(count_tokens, "long", _SLICE_BYTES)(
            F.make_valid_utf8(text)
        )

    def standard_ids(self, text: Column) -> Column:
        """Return the SentencePiece encoder's ids, but preserve a literal ``▁``, which it would turn into a space."""
        vocab_broadcast = self._shared
        model_broadcast = self._model_file

        def encode_batch(texts: pa.Array) -> pa.Array:
            return _standard_ids(
                Vocabulary(*vocab_broadcast.value), model_broadcast.value, texts
            )

        return make_text_udf(encode_batch, "array<int>", _SLICE_BYTES)(
            F.make_valid_utf8(text)
        )

    def standard_count(self, text: Column) -> Column:
        """Return the number of ``standard_ids``, counted inside the UDF to avoid transferring the ids."""
        vocab_broadcast = self._shared
        model_broadcast = self._model_file

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pc.list_value_length(
                _standard_ids(
                    Vocabulary(*vocab_broadcast.value), model_broadcast.value, texts
                )
            )

        return make_text_udf(count_tokens, "int", _SLICE_BYTES)(F.make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text.

        Control ids produce no output. Null ids, unknown ids and invalid UTF-8 bytes become U+FFFD.
        """
        vocab_broadcast = self._shared
        decode_udf = make_text_udf(
            lambda id_lists: _decode_ids(Vocabulary(*vocab_broadcast.value), id_lists),
            "binary",
        )
        return F.make_valid_utf8(decode_udf(ids).cast("string"))


def expand_segmentations(encoded: Column) -> Column:
    """Expand the result of ``encode`` into an array of (``score``, ``ids``), best first."""

    def expand(encoding: Column) -> Column:
        best_ids = encoding["ids"]

        def apply_edits(edits: Column) -> Column:
            def splice_edit(edit: Column, index: Column) -> Column:
                previous_end = F.coalesce(F.get(edits, index - 1)["end"], F.lit(0))
                return F.concat(
                    F.slice(best_ids, previous_end + 1, edit["start"] - previous_end),
                    edit["ids"],
                )

            suffix = F.slice(
                best_ids, F.element_at(edits, -1)["end"] + 1, F.size(best_ids)
            )
            return F.concat(F.flatten(F.transform(edits, splice_edit)), suffix)

        def make_entry(score: Column, ids: Column) -> Column:
            return F.struct(score.alias("score"), ids.alias("ids"))

        alternatives = F.transform(
            encoding["alternatives"],
            lambda alt: make_entry(alt["score"], apply_edits(alt["edits"])),
        )
        return F.concat(F.array(make_entry(encoding["score"], best_ids)), alternatives)

    return let(encoded, expand)


class _SegmentedBatch:
    """A batch of texts stored as a sequence of indices into the lattice of its distinct fragments."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        fragments, self._text_bounds = _fragments(vocabulary, texts)
        self._fragments = fragments.indices.to_numpy()
        self._lattice = Lattice(vocabulary, fragments.dictionary)
        self._paths = self._lattice.best_paths()
        self._first_ids = lengths_to_bounds(
            np.diff(self._paths.offsets.to_numpy())[self._fragments]
        )
        self.id_bounds = self._first_ids[self._text_bounds]
        text_indices = np.repeat(np.arange(len(texts)), np.diff(self._text_bounds))
        self.scores = np.bincount(
            text_indices, self._lattice.scores[self._fragments], len(texts)
        ).astype(float)

    def ids(self) -> pa.ListArray:
        return as_lists(self.id_bounds, self._paths.take(self._fragments).flatten())

    def alternatives(self, limit: int) -> pa.ListArray:
        bounds_and_scores = zip(
            pairwise(self._text_bounds.tolist()), self.scores.tolist()
        )
        return pa.array(
            [
                self._next_best(*bounds, score, limit)
                for bounds, score in bounds_and_scores
            ],
            _ALTERNATIVES_TYPE,
        )

    def _next_best(
        self, start: int, end: int, best_score: float, limit: int
    ) -> list[tuple]:
        positions = start + _smallest_indices(
            self._lattice.regrets[self._fragments[start:end]], limit
        )
        if not len(positions):
            return []
        id_starts, id_ends = (
            self._first_ids[[positions, positions + 1]] - self._first_ids[start]
        ).tolist()
        return [
            (
                best_score - loss,
                [
                    (id_starts[index], id_ends[index], ids)
                    for index, ids in edits.items()
                ],
            )
            for loss, edits in self._lattice.runners_up(
                self._fragments[positions].tolist(), limit
            )
        ]


def _fragments(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each non-empty text with a space and split it. Return the fragments and each text's offset into them."""
    data, bounds = raw_bytes(texts)
    is_non_empty = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][is_non_empty], ord(" "))
    bounds = bounds + lengths_to_bounds(is_non_empty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    is_boundary[bounds] = True
    fragment_bounds = np.flatnonzero(is_boundary)
    return as_binary(data, fragment_bounds).dictionary_encode(), np.searchsorted(
        fragment_bounds, bounds
    )


@lru_cache(maxsize=1)
def _load_encoder(model_file: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


def _standard_ids(
    vocabulary: Vocabulary, model_file: bytes, texts: pa.Array
) -> pa.ListArray:
    encoder = _load_encoder(model_file)
    sentinel_length = len(encoder.encode(_SENTINEL_CHAR))

    def encode_parts(parts: list[str]) -> list[list[int]]:
        return [
            ids[sentinel_length:]
            for ids in encoder.encode(
                [_SENTINEL_CHAR + part for part in parts], num_threads=1
            )
        ]

    fragments, text_bounds = _fragments(vocabulary, texts)
    distinct_fragments = fragments.dictionary.cast(pa.string())
    encoded = encode_parts(distinct_fragments.to_pylist())
    word_mark_ids = vocabulary.byte_ids[list(_WORD_MARK.encode())].tolist()
    for index in np.flatnonzero(pc.match_substring(distinct_fragments, _WORD_MARK)):
        first, *rest = encode_parts(distinct_fragments[index].as_py().split(_WORD_MARK))
        encoded[index] = first + [
            token_id for ids in rest for token_id in word_mark_ids + ids
        ]
    paths = pa.array(encoded, pa.list_(pa.int32())).take(fragments.indices)
    return pc.if_else(
        texts.is_valid(),
        as_lists(paths.offsets.to_numpy()[text_bounds], paths.flatten()),
        None,
    )


def _smallest_indices(values: np.ndarray, limit: int) -> np.ndarray:
    """Return the sorted indices of up to ``limit`` smallest finite values. Ties go to the lower index."""
    if not limit or not len(values):
        return np.empty(0, np.int64)
    kth = min(limit, len(values)) - 1
    indices = np.flatnonzero(
        values <= min(np.partition(values, kth)[kth], np.finfo(float).max)
    )
    return np.sort(indices[np.argsort(values[indices], kind="stable")[:limit]])


def _decode_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    data, bounds = raw_bytes(vocabulary.surfaces.take(ids))
    texts = as_binary(
        data,
        bounds[
            lengths_to_bounds(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
    )
    texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
    return pc.if_else(id_lists.is_valid(), texts, None)
