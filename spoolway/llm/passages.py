"""Text UDFs for substring deduplication: sketch a text, hash selected parts of it, and remove spans.

Positions are zero-based word indices within the text, and end positions are exclusive.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from spoolway.llm.minhash import Banding, sliding_minimum
from spoolway.llm.support.arrays import as_lists, as_struct, make_text_udf
from spoolway.llm.support.words import Shingler, Words
from spoolway.operators.batches import lengths_to_bounds, concat_ranges

SPANS_TYPE = "array<struct<start:int,end:int>>"

_SKETCH_SCHEMA = """n_words int,
    paragraphs array<struct<start:int,end:int,digest:binary,bands:array<long>>>,
    runs array<struct<start:int,end:int,min_hash:long>>"""
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def sketch_text(
    text: Column, min_words: int, shingle_words: int, banding: Banding
) -> Column:
    """Return a text's ``n_words``, its ``paragraphs`` of at least ``min_words`` words, and its window ``runs``.

    A window is any ``min_words`` consecutive words. Adjacent windows usually share a MinHash value, so
    they are run-length encoded, which takes about one entry per 18 windows of 50 words.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        hashes = words.hashes()
        shingler = Shingler(hashes)
        return as_struct(
            n_words=np.diff(words.text_bounds).astype(np.int32),
            paragraphs=_sketch_paragraphs(
                words, hashes, shingler, min_words, shingle_words, banding
            ),
            runs=_window_runs(words, shingler, min_words),
        )

    return make_text_udf(sketch_batch, _SKETCH_SCHEMA)(text.cast("binary"))


def shingle_hashes(text: Column, parts: Column) -> Column:
    """For each of the ``parts``, hash every shingle of ``length`` words between its ``start`` and ``end``."""
    return make_text_udf(_shingle_hashes, "array<array<long>>")(
        text.cast("binary"), parts
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` and return the remaining ``text`` and the ``removed`` code point ranges."""
    return make_text_udf(_remove_spans_batch, f"text string, removed {SPANS_TYPE}")(
        F.make_valid_utf8(text).cast("binary"), spans
    )


def _sketch_paragraphs(
    words: Words,
    hashes: np.ndarray,
    shingler: Shingler,
    min_words: int,
    shingle_words: int,
    banding: Banding,
) -> pa.Array:
    bounds = words.line_bounds()
    has_min_words = np.diff(bounds) >= min_words
    starts = bounds[:-1][has_min_words]
    ends = bounds[1:][has_min_words]
    n_shingles = ends - starts - shingle_words + 1
    band_keys = banding.keys(
        shingler.shingles(shingle_words)[concat_ranges(starts, n_shingles)],
        lengths_to_bounds(n_shingles)[:-1],
    )
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    bands = as_lists(np.arange(len(starts) + 1) * banding.bands, band_keys.ravel())
    return _group_spans_by_text(
        words, starts, ends, digest=pa.array(digests, pa.binary()), bands=bands
    )


def _window_runs(words: Words, shingler: Shingler, window_words: int) -> pa.Array:
    # Shingles one third of a window long are too long to repeat by chance, but short enough to give long runs.
    shingle_words = max(window_words // 3, 1)
    n_windows = np.maximum(np.diff(words.text_bounds) - window_words + 1, 0)
    starts = concat_ranges(words.text_bounds[:-1], n_windows)
    min_hashes = sliding_minimum(
        shingler.shingles(shingle_words), window_words - shingle_words + 1
    )[starts]
    run_bounds = np.union1d(
        lengths_to_bounds(n_windows),
        np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1,
    )
    first_idx = run_bounds[:-1]
    last_idx = run_bounds[1:] - 1
    return _group_spans_by_text(
        words,
        starts[first_idx],
        starts[last_idx] + window_words,
        min_hash=min_hashes[first_idx].view(np.int64),
    )


def _group_spans_by_text(
    words: Words, starts: np.ndarray, ends: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    text_starts = words.text_bounds[words.text_of(starts)]
    spans = as_struct(
        start=(starts - text_starts).astype(np.int32),
        end=(ends - text_starts).astype(np.int32),
        **fields,
    )
    return as_lists(np.searchsorted(starts, words.text_bounds), spans)


def _shingle_hashes(texts: pa.Array, parts: pa.ListArray) -> pa.Array:
    words = Words(texts)
    shingler = Shingler(words.hashes())
    parts_per_text = np.diff(parts.offsets.to_numpy())
    start, end, length = (
        parts.flatten().field(name).to_numpy() for name in ("start", "end", "length")
    )
    n_shingles = end - start - length + 1
    positions = concat_ranges(
        np.repeat(words.text_bounds[:-1], parts_per_text) + start, n_shingles
    )
    lengths = np.repeat(length, n_shingles)
    hashes = np.empty(len(positions), np.uint64)
    for shingle_words in np.unique(length).tolist():
        hashes[lengths == shingle_words] = shingler.shingles(shingle_words)[
            positions[lengths == shingle_words]
        ]
    return as_lists(
        lengths_to_bounds(parts_per_text),
        as_lists(lengths_to_bounds(n_shingles), hashes.view(np.int64)),
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    remove_from_text = partial(_remove_spans_from_text, Words(texts))
    return pa.array(
        [
            text_spans and remove_from_text(index, text_spans)
            for index, text_spans in enumerate(spans.to_pylist())
        ],
        _REMOVAL_RESULT_TYPE,
    )


def _remove_spans_from_text(words: Words, index: int, spans: list[dict]) -> dict:
    """Remove spans from one text. Keep the whitespace on one side of an interior span, preferring a line break."""
    data, (first_word, end_word) = words.data, words.text_bounds[index : index + 2]
    segments, removed_ranges = [], []
    segment_start = decoded_offset = words.offsets[index]
    for start, end in _merged(spans):
        start, end = first_word + start, first_word + end
        byte_start = words.starts[start]
        byte_end = words.ends[end - 1]
        char_start = (removed_ranges[-1][1] if removed_ranges else 0) + len(
            data[decoded_offset:byte_start].decode()
        )
        removed_ranges.append(
            (char_start, char_start + len(data[byte_start:byte_end].decode()))
        )
        decoded_offset = byte_end
        prev_end = words.ends[start - 1] if start > first_word else words.offsets[index]
        next_start = (
            words.starts[end] if end < end_word else words.offsets[index + 1] - 1
        )
        segments.append(data[segment_start:prev_end])
        if start > first_word and end < end_word:
            segments.append(
                data[prev_end:byte_start]
                if b"\n" in data[prev_end:byte_start]
                else data[byte_end:next_start]
            )
        segment_start = next_start
    segments.append(data[segment_start : words.offsets[index + 1] - 1])
    return {"text": b"".join(segments).decode(), "removed": removed_ranges}


def _merged(spans: list[dict]) -> Iterator[tuple[int, int]]:
    (start, end), *rest = sorted((span["start"], span["end"]) for span in spans)
    for next_start, next_end in rest:
        if next_start > end:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end
