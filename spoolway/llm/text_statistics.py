"""Language-agnostic surface statistics for text."""

from __future__ import annotations

import operator
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from spoolway.llm.support.arrays import as_struct, make_text_udf

STATISTICS = (
    "n_words",
    "mean_word_length",
    "mean_line_words",
    "distinct_word_share",
    "stutter_share",
    "repeated_line_share",
    "upper_share",
    "digit_share",
    "non_ascii_share",
    "sentence_marks_per_word",
    "exclamations_per_word",
    "symbols_per_word",
)

_BYTE_CLASSES = {
    "chars": [
        byte
        for byte in range(256)
        if not 0x80 <= byte < 0xC0 and chr(byte) not in string.whitespace
    ],
    "non_ascii": range(0xC0, 0x100),
    "upper": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
}
_CLASS_MEMBERS = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)


def text_statistics(text: Column) -> Column:
    """Compute ``STATISTICS`` over the full text as a struct of doubles. All are 0 for null, empty or blank text.

    ``stutter_share`` is the fraction of words that repeat the previous word.
    """
    return_type = ", ".join(f"{name} double" for name in STATISTICS)
    return make_text_udf(_compute_statistics, return_type)(text.cast("binary"))


def _word_counts(text: bytes) -> tuple[int, ...]:
    words = text.lower().split()
    lines = list(filter(bytes.strip, text.splitlines()))
    return (
        len(words),
        len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        len(lines),
        len(set(lines)),
    )


def _compute_statistics(array: pa.Array) -> pa.Array:
    texts = array.fill_null(b"").to_pylist()
    n_words, n_distinct_words, n_adjacent_repeats, n_lines, n_distinct_lines = (
        np.reshape(list(map(_word_counts, texts)), (-1, 5)).T
    )
    histograms = np.reshape(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts],
        (-1, 256),
    )
    class_counts = dict(zip(_BYTE_CLASSES, (histograms @ _CLASS_MEMBERS).T))
    word_denom = np.maximum(n_words, 1)
    line_denom = np.maximum(n_lines, 1)
    char_denom = np.maximum(class_counts["chars"], 1)
    return as_struct(
        n_words=n_words.astype(float),
        mean_word_length=class_counts["chars"] / word_denom,
        mean_line_words=n_words / line_denom,
        distinct_word_share=n_distinct_words / word_denom,
        stutter_share=n_adjacent_repeats / word_denom,
        repeated_line_share=(n_lines - n_distinct_lines) / line_denom,
        upper_share=class_counts["upper"] / char_denom,
        digit_share=class_counts["digits"] / char_denom,
        non_ascii_share=class_counts["non_ascii"] / char_denom,
        sentence_marks_per_word=class_counts["sentence_marks"] / word_denom,
        exclamations_per_word=class_counts["exclamations"] / word_denom,
        symbols_per_word=class_counts["symbols"] / word_denom,
    )
