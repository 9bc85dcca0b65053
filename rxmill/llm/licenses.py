"""Detecting licence statements by ordered signature rules, in SQL expressions with no shuffle.

Rules match a text's words with ASCII case and punctuation removed, so line breaks and comment
markers inside a statement do not matter. Each rule runs only on texts that hold its keyword. Where
detections overlap, the rule of higher priority wins, and at equal priority a detection inside a
longer one is dropped: "CC BY-NC 4.0" does not also count as "CC BY".
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.expressions import (
    find_all,
    let,
    to_char_class,
    null_to_empty,
    with_struct_fields,
)
from rxmill.llm.license_rules import RULES, LicenseRule

_SEPARATORS = to_char_class(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_GAP = f"[{_SEPARATORS}]+"
_WORD = f"[^{_SEPARATORS}]+"
_RULE_SCHEMA = (
    "struct<label: string, keyword: string, pattern: string, priority: int, rule: int>"
)


def _rules_literal(rules: Sequence[LicenseRule]) -> Column:
    """The rules as one constant. A match takes the space before each of its words."""
    entries = [
        rule._asdict() | {"pattern": f" (?:{rule.pattern})(?= )", "rule": number}
        for number, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(entries)), f"array<{_RULE_SCHEMA}>")


def _normalize_words(text: Column) -> Column:
    """The text's words in lower case, with one space before and after each."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), _GAP, " ")


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _find_matches(
    text: Column, keywords: Column, rules: Sequence[LicenseRule]
) -> Column:
    def of_rule(spaced: Column, rule: Column) -> Column:
        return F.transform(
            find_all(spaced, rule["pattern"], _count_spaces),
            lambda match: F.struct(
                *(match[field].alias(field) for field in ("start", "end")),
                *(rule[field].alias(field) for field in ("rule", "label", "priority")),
            ),
        )

    gated = F.filter(
        _rules_literal(rules), lambda rule: F.array_contains(keywords, rule["keyword"])
    )
    found = let(
        _normalize_words(text),
        lambda spaced: F.flatten(
            F.transform(gated, lambda rule: of_rule(spaced, rule))
        ),
    )
    return F.when(F.size(keywords) > 0, F.sort_array(found)).otherwise(F.array())


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    wins_tie = contains & (is_longer | (other["rule"] < match["rule"]))
    return F.when(other["priority"] == match["priority"], wins_tie).otherwise(
        overlaps & (other["priority"] > match["priority"])
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve overlaps among matches sorted by start.

    A rule matches at most once per word, so overlapping matches lie within ``reach`` places of
    each other, and the work stays in proportion to their number.
    """
    longest = F.array_max(
        F.transform(matches, lambda match: match["end"] - match["start"])
    )

    def survivors(reach: Column) -> Column:
        def survives(match: Column, at: Column) -> Column:
            last = F.least(at + reach, F.size(matches) - 1)
            nearby = F.sequence(F.greatest(at - reach, F.lit(0)), last)
            return ~F.exists(nearby, lambda other: _suppresses(matches[other], match))

        return F.filter(matches, survives)

    return let(longest * F.size(F.array_distinct(matches["rule"])), survivors)


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Search each whole ``text`` and add these columns, replacing any of the same names.

    - ``n_words``: words, separated by any ASCII character that is no letter or digit.
    - ``matches``: every match of every rule, as ``start`` and exclusive ``end`` in words from 0,
      ``rule`` (its place in ``rules``), ``label`` and ``priority``.
    - ``detections``: the matches that no other suppresses. Of equal ones the earlier rule's stays.
    - ``labels``: the detections' labels, distinct and sorted.
    - ``score``: the highest priority found, as a fraction of 100; 0 without a detection.

    A null text counts as empty. Every row is searched on its own, so null ids and repeated rows
    need no care.
    """
    text = null_to_empty("text")
    keywords = F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")

    def summary(words: Column, matches: Column) -> Column:
        return let(
            _resolve_overlaps(matches),
            lambda detections: F.struct(
                F.size(words).cast("long").alias("n_words"),
                matches.alias("matches"),
                detections.alias("detections"),
                F.sort_array(F.array_distinct(detections["label"])).alias("labels"),
                (F.coalesce(F.array_max(detections["priority"]), F.lit(0)) / 100).alias(
                    "score"
                ),
            ),
        )

    def scan(words: Column) -> Column:
        found = let(
            F.array_intersect(words, keywords),
            lambda held: _find_matches(text, held, rules),
        )
        return let(found, lambda matches: summary(words, matches))

    return with_struct_fields(
        documents, let(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0), scan)
    )
