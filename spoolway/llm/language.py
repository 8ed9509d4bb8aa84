"""Language identification using multinomial naive Bayes over hashed character n-grams.

Tasks compute partial n-gram counts per language, which Spark then sums. The log-probability matrix, whose size
does not depend on the corpus, is broadcast. Scoring takes two sparse products per batch: n-grams to distinct
words, and words to documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import pinned, workspace
from spoolway.llm.support.arrays import (
    as_struct,
    code_points,
    make_text_udf,
    text_slices,
)
from spoolway.llm.support.frames import limit_text_batch_size, with_derived
from spoolway.operators.batches import as_binary, mix64, raw_bytes

UNDETERMINED = "und"

_SLICE_BYTES = 2 << 20
_LANGUAGES_IN_MEMORY = 16
# Reserved feature id for a language's document count, used to compute its prior.
_DOC_COUNT_FEATURE = -1
# Lowercases ASCII letters, maps other ASCII characters to spaces, and leaves non-ASCII bytes unchanged.
_BYTE_NORMALISATION_TABLE = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    np.uint8,
)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the character n-grams (length 1 to ``longest``) of space-padded words into ``size`` features."""

    longest: int = 4
    size: int = 1 << 18

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and feature id of every n-gram in ``words``."""
        padded = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
        chars = code_points(raw_bytes(padded)[0])
        char_to_word = np.repeat(
            np.arange(len(words), dtype=np.int32), pc.utf8_length(padded).to_numpy()
        )
        hashes = np.zeros(len(chars), np.uint64)
        word_indices = []
        features = []
        for offset in range(min(self.longest, max(len(chars), 1))):
            count = len(chars) - offset
            hashes = mix64(hashes[:count] + chars[offset:])
            within_word = (
                char_to_word[:count] == char_to_word[offset:] if offset else chars != 32
            )
            word_indices.append(char_to_word[:count][within_word])
            features.append(
                (
                    (hashes[within_word] >> np.uint64(32)) * np.uint64(self.size)
                    >> np.uint64(32)
                ).view(np.int64)
            )
        return np.concatenate(word_indices, dtype=np.int64), np.concatenate(features)

    def counts(self, texts: pa.Array) -> np.ndarray:
        words, _, occurrences = _distinct_words(texts)
        word_indices, features = self.of(words)
        return np.bincount(
            features,
            np.bincount(occurrences, minlength=len(words))[word_indices],
            self.size,
        ).astype(np.int64)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier. ``log_probabilities`` has one row per language, with 0 for features unseen in training."""

    ngrams: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @staticmethod
    def fit(
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        ngrams: NgramHasher = NgramHasher(),
        smoothing: float = 0.1,
        max_languages: int = 256,
    ) -> LanguageModel:
        """Train on the full text of every labelled row that contains a letter. Rows are not deduplicated.

        The model holds at most ``max_languages`` times ``ngrams.size`` weights; more languages raise ``ValueError``.
        If no rows qualify, the model has no languages.
        """
        limit_text_batch_size(docs.sparkSession)
        text = F.make_valid_utf8(text_col)
        labelled = docs.where(F.col(lang_col).isNotNull() & has_letter(text))
        labelled = labelled.select(
            F.col(lang_col).cast("string").alias("lang"), text.alias("text")
        )
        partial_counts = labelled.mapInArrow(
            lambda batches: _count(batches, ngrams), "lang string, feature long, n long"
        )
        with workspace(docs.sparkSession):
            totals = pinned(
                partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
            )
            doc_counts = sorted(
                totals.where(F.col("feature") == _DOC_COUNT_FEATURE)
                .select("lang", "n")
                .head(max_languages + 1)
            )
            if len(doc_counts) > max_languages:
                raise ValueError(f"{lang_col} has more than {max_languages} values")
            feature_counts = totals.where(
                F.col("feature") != _DOC_COUNT_FEATURE
            ).toArrow()
        languages = [lang for lang, _ in doc_counts]
        counts = np.zeros((len(languages), ngrams.size), np.float32)
        lang_indices = pc.index_in(
            feature_counts["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_indices, feature_counts["feature"].to_numpy()] = feature_counts[
            "n"
        ].to_numpy()
        is_seen = counts.any(axis=0)
        smoothed = counts[:, is_seen] + smoothing
        counts[:, is_seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return LanguageModel(
            ngrams,
            languages,
            np.log([doc_count for _, doc_count in doc_counts]),
            counts,
        )

    def predict(
        self,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang_pred",
        score_col: str = "score",
    ) -> DataFrame:
        """Add or overwrite columns with the most likely language of each full text and a score from 0 to 1.

        The score is the language's posterior times the fraction of the text's n-grams seen in training, so
        unseen scripts score low. Ties are broken alphabetically. The result is ``und`` with a score of 0
        if the text is null or has no letters, or if the model has no languages.
        """
        ngrams = self.ngrams
        languages = pa.array(self.languages, pa.string())
        log_priors = self.log_priors
        if not self.languages:
            return docs.withColumns(
                {lang_col: F.lit(UNDETERMINED), score_col: F.lit(0.0)}
            )
        limit_text_batch_size(docs.sparkSession)
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def classify(texts: pa.Array) -> pa.Array:
            log_likelihoods, coverage = _compute_log_likelihoods(
                texts, ngrams, broadcast_log_probs.value
            )
            # Each character appears in n-grams of every length, so scale down to avoid overcounting its evidence.
            logits = log_likelihoods / ngrams.longest + log_priors
            posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            return as_struct(
                lang=languages.take(logits.argmax(axis=1)), score=posterior * coverage
            )

        text = F.make_valid_utf8(text_col)
        raw_prediction = make_text_udf(
            classify, "lang string, score double", _SLICE_BYTES
        )(text)
        fallback = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        prediction = F.when(has_letter(text), raw_prediction).otherwise(fallback)
        return with_derived(
            docs,
            prediction,
            lambda result: {lang_col: result["lang"], score_col: result["score"]},
        )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words in ``texts``, plus the text index and word index of every occurrence."""
    data, bounds = raw_bytes(texts)
    word_lists = pc.ascii_split_whitespace(
        as_binary(_BYTE_NORMALISATION_TABLE[data], bounds).view(pa.string())
    )
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary,
        pc.list_parent_indices(word_lists).to_numpy()[is_word],
        encoded.indices.to_numpy()[is_word],
    )


def _count(
    batches: Iterator[pa.RecordBatch], ngrams: NgramHasher
) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(ngrams.size + 1, np.int64))

    def flush(lang: str) -> pa.RecordBatch:
        counts = counts_by_lang.pop(lang)
        indices = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(indices)),
                "feature": indices + _DOC_COUNT_FEATURE,
                "n": counts[indices],
            }
        )

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts_by_lang[lang][0] += len(texts)
            for text_slice in text_slices(texts, _SLICE_BYTES):
                counts_by_lang[lang][1:] += ngrams.counts(texts[text_slice])
            if len(counts_by_lang) > _LANGUAGES_IN_MEMORY:
                yield flush(
                    min(
                        counts_by_lang, key=lambda language: counts_by_lang[language][0]
                    )
                )
    yield from map(flush, list(counts_by_lang))


def _compute_log_likelihoods(
    texts: pa.Array, ngrams: NgramHasher, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log-likelihood per language and the fraction of its n-grams seen in training."""
    words, text_indices, occurrences = _distinct_words(texts)
    word_indices, features = ngrams.of(words)

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(
            text_indices,
            np.bincount(word_indices, weights, len(words))[occurrences],
            len(texts),
        )

    coverage = sum_per_text(log_probs[0][features] != 0) / np.maximum(
        sum_per_text(None), 1
    )
    return (
        np.stack([sum_per_text(row[features]) for row in log_probs], axis=1),
        coverage,
    )
