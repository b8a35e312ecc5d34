"""Detect license statements in text using ordered signature rules.

The scan uses only row-level column expressions, so it needs no shuffle and runs no Python on the executors.
"""

import json
from collections.abc import Callable, Sequence
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.license_rules import SIGNATURES, TOP_PRIORITY, Signature

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan ``text`` and add the ``n_words``, ``detections``, ``licenses`` and ``license_score`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A signature's pattern is only
    evaluated on texts containing one of its keywords. ``detections`` lists every match in text order: ``start`` and
    exclusive ``end`` (zero-based word offsets), ``rule`` (the signature index), ``label``, ``priority`` and ``kept``.

    Nested matches are suppressed. Identical spans are resolved by highest priority, then earliest rule, and the same
    precedence applies to any remaining overlaps. ``licenses`` holds the sorted distinct labels of the retained matches,
    and ``license_score`` is their highest priority divided by ``TOP_PRIORITY``.

    Null or empty text yields no words, no detections and a score of 0. All rows, including duplicates, are preserved
    along with their other columns; existing columns with the output names are replaced. Long texts are never truncated,
    and empty input produces empty output.
    """
    lowercased = F.translate(
        F.concat_ws("", F.lit(" "), "text", F.lit(" ")),
        ascii_uppercase,
        ascii_lowercase,
    )

    def scan(normalized: Column, words: Column) -> Column:
        sorted_matches = F.sort_array(
            _find_matches(
                normalized, _prefilter_signatures(words, signatures), signatures
            )
        )
        return _evaluate_once(
            sorted_matches,
            lambda matches: _build_license_report(F.size(words) - 2, matches),
        )

    def tokenize_and_scan(normalized: Column) -> Column:
        return _evaluate_once(
            F.split(normalized, " "), lambda words: scan(normalized, words)
        )

    report = _evaluate_once(
        F.regexp_replace(lowercased, _SEPARATOR_PATTERN, " "), tokenize_and_scan
    )
    return docs.drop("n_words", "detections", "licenses", "license_score").select(
        "*", F.inline(F.array(report))
    )


def _build_license_report(n_words: Column, matches: Column) -> Column:
    def build_struct(retained: Column) -> Column:
        return F.struct(
            n_words.cast("bigint").alias("n_words"),
            _build_detections(matches, retained).alias("detections"),
            F.sort_array(F.array_distinct(retained.label)).alias("licenses"),
            F.coalesce(-F.array_min(retained.demerit) / TOP_PRIORITY, F.lit(0.0)).alias(
                "license_score"
            ),
        )

    return _evaluate_once(
        _resolve_overlaps(_drop_nested_matches(matches)), build_struct
    )


def _prefilter_signatures(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the indices of the signatures with at least one keyword in ``words``."""
    indices_by_keyword: dict[str, list[int]] = {}
    for rule_index, signature in enumerate(signatures):
        for keyword in signature.keywords.split():
            indices_by_keyword.setdefault(keyword, []).append(rule_index)
    keyword_map = _nested_literal(indices_by_keyword, "map<string, array<int>>")
    matched_keywords = F.array_intersect(words, F.map_keys(keyword_map))
    return F.array_distinct(
        F.flatten(F.transform(matched_keywords, lambda keyword: keyword_map[keyword]))
    )


def _find_matches(
    normalized: Column, rule_indices: Column, signatures: Sequence[Signature]
) -> Column:
    """Return all matches of the given rules as structs that sort enclosing and higher-precedence matches first.

    Each word is preceded by exactly one space, so counting spaces within and between matches gives their word offsets.
    """
    entries = [
        signature._asdict() | {"regex": f" (?:{signature.pattern})(?= )"}
        for signature in signatures
    ]
    rules = _nested_literal(
        entries, "array<struct<regex: string, label: string, priority: int>>"
    )

    def match_rule(rule_index: Column) -> Column:
        rule = rules[rule_index]

        def build_match(length: Column, end: Column) -> Column:
            sort_keys = {
                "start": end - length,
                "shortness": -length,
                "demerit": -rule.priority,
                "rule": rule_index,
            }
            fields = sort_keys | {"end": end, "label": rule.label}
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def locate_matches(lengths: Column) -> Column:
            gaps = F.transform(
                F.slice(F.split(normalized, rule.regex), 1, F.size(lengths)),
                _count_spaces,
            )
            return F.zip_with(
                lengths, _prefix_scan(F.zip_with(gaps, lengths, add), add), build_match
            )

        lengths = F.transform(
            F.regexp_extract_all(normalized, rule.regex, 0), _count_spaces
        )
        return _evaluate_once(
            lengths,
            lambda arr: F.when(F.size(arr) > 0, locate_matches(arr)).otherwise(
                F.array()
            ),
        )

    return F.flatten(F.transform(rule_indices, match_rule))


def _drop_nested_matches(matches: Column) -> Column:
    """Drop nested matches from a sorted array by keeping only those that end after all preceding matches."""
    return _evaluate_once(
        _prefix_scan(matches.end, F.greatest),
        lambda max_ends: F.filter(
            matches,
            lambda match, i: match.end > F.coalesce(F.get(max_ends, i - 1), F.lit(0)),
        ),
    )


def _resolve_overlaps(outermost_matches: Column) -> Column:
    """Drop matches that overlap a higher-precedence match.

    Start and end offsets both increase, so an n-word match can overlap at most n neighbors on each side.
    """

    def drop_suppressed(matches: Column) -> Column:
        def is_suppressed(match: Column, i: Column) -> Column:
            def suppresses_match(neighbor: Column) -> Column:
                has_precedence = F.struct(neighbor.demerit, neighbor.rule) < F.struct(
                    match.demerit, match.rule
                )
                return (
                    has_precedence
                    & (neighbor.start < match.end)
                    & (match.start < neighbor.end)
                )

            length = match.end - match.start
            return F.exists(
                F.slice(matches, F.greatest(i - length, F.lit(0)) + 1, 2 * length + 1),
                suppresses_match,
            )

        return F.filter(matches, lambda match, i: ~is_suppressed(match, i))

    return _evaluate_once(outermost_matches, drop_suppressed)


def _build_detections(matches: Column, retained: Column) -> Column:
    """Return all matches with a ``kept`` flag.

    After concatenating and sorting both arrays, each retained match appears as a pair of adjacent duplicates.
    """

    def flag_retained(merged: Column) -> Column:
        def build_detection(match: Column, i: Column) -> Column:
            fields = [
                match[name].alias(name) for name in ("start", "end", "rule", "label")
            ]
            is_kept, is_duplicate = (
                F.get(merged, i + offset).eqNullSafe(match) for offset in (1, -1)
            )
            return F.when(
                ~is_duplicate,
                F.struct(
                    *fields, (-match.demerit).alias("priority"), is_kept.alias("kept")
                ),
            )

        return F.filter(
            F.transform(merged, build_detection),
            lambda detection: detection.isNotNull(),
        )

    return _evaluate_once(F.sort_array(F.concat(matches, retained)), flag_retained)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers. Stride doubling avoids one array copy per element."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(arr: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        )

    return _evaluate_once(values, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal column from JSON. Spark parses it once, during constant folding."""
    return F.from_json(F.lit(json.dumps(value)), schema)
