"""Finding and masking personal data and credentials, in SQL expressions and without a shuffle.

A pattern proposes spans, a validator such as a checksum confirms them, and words nearby raise or
lower their score. Kinds whose shape is proof enough stay above the default threshold whatever
stands nearby. Kinds that look like any other number reach it only with a supporting word.

Repeated groups in the patterns are possessive, so that a very long run of digits or labels can
neither overflow the matcher's stack nor make it retry from every position.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.checksums import passes_luhn, passes_mod_97, passes_weighted_checksum
from rxmill.llm.expressions import (
    find_all,
    let,
    null_to_empty,
    running_totals,
    with_struct_fields,
)

_CHARS_BEFORE, _CHARS_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.2
_NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|isbn|sku|order|invoice|serial|tracking|ndc|lot|dummy"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII or credential.

    Attributes:
        pattern: Java regular expression that matches candidate spans.
        score: Base confidence of a valid span, before adjusting for context.
        context: Regex of context words that raise the score when they occur near the span.
        is_valid: Predicate that validates the matched text.
        sign: Substring present in every match, used as a prefilter: texts without it are skipped.
            Defaults to any digit.
    """

    kind: str
    pattern: str
    score: float
    context: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    sign: str | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_ipv6(value: Column) -> Column:
    groups = F.regexp_count(value, F.lit("[0-9A-Fa-f]+"))
    double_colons = F.regexp_count(value, F.lit(":(?=:)"))
    return ((double_colons == 0) & (groups == 8)) | (
        (double_colons == 1) & groups.between(3, 7)
    )


def _is_card_number(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def _looks_random(value: Column) -> Column:
    has_varied_chars = F.size(F.array_distinct(F.split(value, ""))) >= 10
    return (
        (F.length(_extract_digits(value)) >= 2)
        & value.rlike("[A-Za-z]")
        & has_varied_chars
    )


# PII types that can be identified by format alone, without context words.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|mail(?:to)?|contact|courriel|correo",
        sign="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "ip|host|server|client|address",
        _is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.8,
        "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
        _is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.85,
        "iban|account|bank|konto|compte|cuenta",
        lambda value: (F.length(value) >= 15) & passes_mod_97(value),
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        0.25,
        "routing|aba|rtn",
        lambda value: passes_weighted_checksum(value, 3, 7, 1),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.55,
        "ssn|social security",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.4,
        "phone|tel|call|mobile|cell|fax",
    ),
    Recognizer(
        "npi",
        r"\b[12][0-9]{9}\b",
        0.3,
        "npi|provider|prescriber",
        lambda value: passes_luhn(F.concat(F.lit("80840"), value)),
    ),
    Recognizer(
        "dea_number",
        r"\b[ABFGMPR][A-Z][0-9]{7}\b",
        0.4,
        "dea|prescriber|registration",
        lambda value: passes_weighted_checksum(
            _extract_digits(value), 1, 2, 1, 2, 1, 2, -1
        ),
    ),
    Recognizer(
        "birth_date",
        r"\b(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|(?:[0-3]?[0-9][/.]){2}(?:19|20)[0-9]{2})\b",
        0.2,
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{0,4}+(?![\w:])",
        0.6,
        "ip|ipv6|host|server|client|address",
        _is_ipv6,
    ),
    Recognizer(
        "mac_address",
        r"(?<![\w:-])[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}(?![\w:-])",
        0.4,
        "mac|ether|ethernet|bssid|device",
    ),
    Recognizer(
        "access_key",
        r"\b(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abp]-[0-9A-Za-z-]{20,}+)\b",
        0.9,
        "key|token",
        sign="",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{24,}+={0,2}",
        0.3,
        "token|secret|password|passwd|key|apikey|bearer|credentials?",
        _looks_random,
    ),
)


def _utf32_substring(utf32: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes. The fixed width avoids scanning to the offset."""
    byte_slice = F.substr(utf32, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), byte_slice), "UTF-32")


def _score_match(utf32: Column, match: Column, recognizer: Recognizer) -> Column:
    before = _utf32_substring(
        utf32, F.greatest(match["start"] - _CHARS_BEFORE, F.lit(0)), match["start"]
    )
    context = F.concat_ws(
        " ", before, _utf32_substring(utf32, match["end"], match["end"] + _CHARS_AFTER)
    )

    def has_context(pattern: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{pattern})(?!\p{{L}})").cast("int")

    adjustment = _SUPPORT * has_context(recognizer.context) - _DOUBT * has_context(
        _NEGATIVE_CONTEXT_WORDS
    )
    return F.least(F.round(adjustment + recognizer.score, 2), F.lit(1.0))


def _find_recognizer_spans(
    text: Column, has_digit: Column, recognizer: Recognizer
) -> Column:
    def to_span(utf32: Column, match: Column) -> Column:
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            _score_match(utf32, match, recognizer).alias("score"),
        )

    def score_matches(matches: Column) -> Column:
        encoded = F.when(F.size(matches) > 0, F.encode(text, "UTF-32"))
        return let(
            encoded,
            lambda utf32: F.transform(matches, lambda match: to_span(utf32, match)),
        )

    candidates = find_all(text, F.lit(recognizer.pattern))
    spans = let(
        F.filter(candidates, lambda match: recognizer.is_valid(match["value"])),
        score_matches,
    )
    may_match = has_digit if recognizer.sign is None else text.contains(recognizer.sign)
    return F.when(may_match, spans).otherwise(F.array())


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return PII spans as structs of ``kind``, ``start``, ``end`` and ``score``.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code point positions, and
    ``end`` is exclusive. Spans of different kinds may overlap. Null text yields an empty array.
    """
    text = null_to_empty(text)
    spans = let(
        text.rlike("[0-9]"),
        lambda has_digit: F.concat(
            *(_find_recognizer_spans(text, has_digit, r) for r in recognizers)
        ),
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def _merged_span_boundaries(spans: Column) -> Column:
    """Merge overlapping spans and return their alternating start and end boundaries.

    Each start boundary has the kind of the first span in its merged interval.
    """

    def to_events(span: Column) -> Column:
        # At the same position, ends sort before starts, and longer spans start first.
        tiebreakers = (span["start"] - span["end"]).alias("rank"), span["kind"].alias(
            "kind"
        )
        return F.array(
            F.struct(span["start"].alias("at"), F.lit(1).alias("step"), *tiebreakers),
            F.struct(span["end"].alias("at"), F.lit(-1).alias("step"), *tiebreakers),
        )

    def filter_outermost(events: Column) -> Column:
        return let(
            running_totals(events["step"]),
            lambda depths: F.filter(
                events, lambda event, i: 2 * depths[i] == event["step"] + 1
            ),
        )

    return let(F.sort_array(F.flatten(F.transform(spans, to_events))), filter_outermost)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with their kind, e.g. ``[EMAIL]``. Overlapping spans share the first's mask."""

    def rebuild_text(utf32: Column, boundaries: Column) -> Column:
        def render_segment(boundary: Column, i: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(boundary["kind"]), F.lit("]"))
            end = F.coalesce(F.get(boundaries, i + 1)["at"], F.length(text))
            return F.when(boundary["step"] == 1, mask).otherwise(
                _utf32_substring(utf32, boundary["at"], end)
            )

        prefix = _utf32_substring(utf32, F.lit(0), boundaries[0]["at"])
        return F.concat_ws("", prefix, F.transform(boundaries, render_segment))

    def apply_masks(boundaries: Column) -> Column:
        masked_text = let(
            F.encode(text, "UTF-32"), lambda utf32: rebuild_text(utf32, boundaries)
        )
        return F.when(F.size(boundaries) > 0, masked_text).otherwise(text)

    return let(_merged_span_boundaries(spans), apply_masks)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add or replace a ``spans`` column with the result of `find_pii_spans` on the full ``text``.

    Rows are processed independently, so null ids and duplicate rows need no special handling.
    """
    spans = find_pii_spans(F.col("text"), recognizers, min_score)
    return with_struct_fields(documents, F.struct(spans.alias("spans")))


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Mask the spans `find_pii_spans` finds in ``text``. Nulls and other columns are unchanged."""
    text = F.col("text")
    spans = find_pii_spans(text, recognizers, min_score)
    return documents.withColumn("text", mask_spans(text, spans))
