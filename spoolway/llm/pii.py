"""Detect and mask PII with native Spark expressions, row by row and without a shuffle.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms them,
and context keywords near a span raise or lower its score.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.llm.support.expressions import let, running

_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.3
_BLOCK_CHARS = 1024


@dataclass(frozen=True)
class Recognizer:
    """The detection rule for one kind of PII.

    Its spans are the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``. Their initial
    ``score`` is raised by a nearby keyword from ``cues`` and lowered by one from ``doubts``. Spans of a ``base``
    kind are always reported; others only if their score is high enough and no other span contains them.
    ``needs`` is a prefilter: a character that every match contains, or None to require any digit.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True)
    cues: Sequence[str] = ()
    doubts: Sequence[str] = ()
    base: bool = False
    needs: str | None = None


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(code: Column) -> Column:
    """Check an IBAN: with the first four characters moved to the end and A-Z as 10-35, the value mod 97 must be 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(code, F.lit(5)), F.substring(code, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _strip_separators(match: Column) -> Column:
    return F.translate(match, " ().+-", "")


def _is_card(match: Column) -> Column:
    return let(
        _strip_separators(match),
        lambda digits: F.when(F.length(digits).between(14, 19), passes_luhn(digits)),
    )


def _is_iban(match: Column) -> Column:
    return let(
        _strip_separators(match),
        lambda code: F.length(code).between(15, 34) & passes_mod_97(code),
    )


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_strip_separators(match)).between(10, 15)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


_CARD_KEYWORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_KEYWORDS = (
    "phone",
    "tel",
    "telephone",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_NEGATIVE_KEYWORDS = ("order", "invoice", "serial", "isbn", "tracking", "sku")

# Possessive quantifiers stop Java's regex engine from recursing, and lookbehinds stop it from retrying at every
# position of a long run. Neither changes what the base patterns match.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        cues=("mail", "email", "contact", "courriel", "correo"),
        base=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        is_valid=_is_ip,
        cues=("ip", "host", "server", "client", "address"),
        doubts=("version", "release", "section"),
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        _is_card,
        _CARD_KEYWORDS,
        _NEGATIVE_KEYWORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _is_phone,
        _PHONE_KEYWORDS,
        _NEGATIVE_KEYWORDS,
        base=True,
        needs="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        score=0.8,
        is_valid=_is_iban,
        cues=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    # The base patterns greedily consume a number adjacent to a card or phone number, and then fail validation.
    Recognizer(
        "adjoined_card",
        r"[2-6](?<![0-9].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        score=0.6,
        is_valid=_is_card,
        cues=_CARD_KEYWORDS,
        doubts=_NEGATIVE_KEYWORDS,
    ),
    Recognizer(
        "formatted_phone",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.6,
        cues=_PHONE_KEYWORDS,
        doubts=_NEGATIVE_KEYWORDS,
    ),
    Recognizer(
        "local_phone",
        r"[0-9](?<![0-9.-].)[0-9]{2}([ .-])[0-9]{3}\1[0-9]{4}(?![0-9])",
        0.3,
        cues=_PHONE_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.3,
        is_valid=_is_ssn,
        cues=("ssn", "social security"),
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``score``, ``base``), sorted by start, then recognizer order.

    Positions are zero-based code point offsets with an exclusive end. Null or empty text has no spans. The cost
    is linear in the text length and O(n log n) in the number of matches.
    """

    def find_candidates(full_text: Column, has_digit: Column) -> Column:
        def apply_recognizer(rank: int, recognizer: Recognizer) -> Column:
            return F.when(
                (
                    has_digit
                    if recognizer.needs is None
                    else full_text.contains(recognizer.needs)
                ),
                _spans(full_text, recognizer, rank),
            )

        candidates = F.flatten(
            F.array_compact(
                F.array(*(apply_recognizer(*entry) for entry in enumerate(recognizers)))
            )
        )
        return F.filter(
            candidates, lambda span: span["base"] | (span["score"] >= min_score)
        )

    candidates = let(
        text,
        lambda full_text: let(
            full_text.rlike("[0-9]"),
            lambda has_digit: find_candidates(full_text, has_digit),
        ),
    )
    fields = ("kind", "start", "end", "score", "base")
    sorted_spans = _sort_spans(
        _drop_nested_spans(candidates), lambda span: [span["start"], span["rank"]]
    )
    return F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``. Overlapping spans are merged and take the kind of the first."""

    def build_masked_text(
        pii_spans: Column, max_ends: Column, blocks: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(_substring_from_blocks(blocks, prev_end, span["start"]), mask),
            )

        suffix = _substring_from_blocks(
            blocks, F.element_at(max_ends, -1), F.size(blocks) * _BLOCK_CHARS
        )
        return F.concat(F.array_join(F.transform(pii_spans, build_segment), ""), suffix)

    def mask_all(pii_spans: Column) -> Column:
        text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
        masked_text = let(
            _running_max_end(pii_spans),
            lambda max_ends: let(
                text_blocks,
                lambda blocks: build_masked_text(pii_spans, max_ends, blocks),
            ),
        )
        return F.when(F.size(pii_spans) > 0, masked_text).otherwise(text)

    return let(spans, mask_all)


def detect_pii(
    docs: DataFrame, text_col: str = "text", spans_col: str = "spans"
) -> DataFrame:
    """Add the ``detect_pii_spans`` result to every row, including duplicates, replacing any existing ``spans_col``."""
    return docs.withColumn(spans_col, detect_pii_spans(F.col(text_col)))


def mask_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Mask the PII in every row. Null texts, texts without PII and all other columns are unchanged."""
    return docs.withColumn(
        text_col, mask_spans(F.col(text_col), detect_pii_spans(F.col(text_col)))
    )


def _spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a recognizer's valid spans, or null if nothing matches. Offsets are cumulative match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(ends: Column, match: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(_CONTEXT_CHARS))
            after = F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS))
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (ends[i] - F.length(match)).alias("start"),
                ends[i].alias("end"),
                _score_with_context(
                    recognizer, F.lower(F.concat_ws(" ", before, after))
                ).alias("score"),
                F.lit(recognizer.base).alias("base"),
                F.lit(rank).alias("rank"),
            )
            return F.when(recognizer.is_valid(match), span)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            running(segment_lengths, operator.add),
            lambda ends: F.array_compact(
                F.transform(matches, lambda match, i: build_span(ends, match, i))
            ),
        )

    def locate_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_if_matched
    )


def _score_with_context(recognizer: Recognizer, context: Column) -> Column:
    def has_keyword(keywords: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?<!\p{{L}})({'|'.join(keywords)})(?!\p{{L}})").cast("int")
            if keywords
            else F.lit(0)
        )

    score = recognizer.score + _CONTEXT_WEIGHT * (
        has_keyword(recognizer.cues) - has_keyword(recognizer.doubts)
    )
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 6)


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            F.array(*sort_keys(span)).alias("key"), span.alias("span")
        ),
    )
    return F.transform(F.sort_array(keyed_spans), lambda entry: entry["span"])


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return running(F.transform(spans, lambda span: span["end"]), F.greatest)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop non-base spans that are contained in another span."""

    def filter_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["base"]
            | (i == 0)
            | (span["end"] > F.get(max_ends, i - 1)),
        )

    longest_first = _sort_spans(
        spans, lambda span: [span["start"], -span["end"], span["rank"]]
    )
    return let(
        longest_first,
        lambda sorted_spans: let(
            _running_max_end(sorted_spans),
            lambda max_ends: filter_nested(sorted_spans, max_ends),
        ),
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from text split into blocks. On the full text, ``substring`` would scan from the start."""
    first_block = (start / _BLOCK_CHARS).cast("int")
    last_block = (end / _BLOCK_CHARS).cast("int")
    joined_blocks = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substring(joined_blocks, start % _BLOCK_CHARS + 1, end - start)
