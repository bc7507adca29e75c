"""Detect licence notices with prioritised regex rules, using only built-in Spark functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.columns import evaluate_once
from tickhouse.llm.documents import on_all_cores, text_or_empty
from tickhouse.llm.license_rules import NO_LABEL, RULES, TERMS, Rule
from tickhouse.llm.spans import let, find_match_spans, prefix_scan

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_LIST = (
    "array<struct<label: string, keyword: string, pattern: string, priority: int, base: boolean, "
    "number: int>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect the licence notices in each document, in one pass without a shuffle.

    Text is lowercased and split into words on ASCII punctuation, control characters and spaces. A
    rule runs only on texts that contain its keyword. A match is suppressed if a higher-priority
    match overlaps it or an equal-priority match contains it. For identical spans of equal priority,
    the earlier rule wins.

    Returns one row per input row:

    - ``doc_id`` and ``n_words``;
    - ``detections``: every match, with its ``start`` and exclusive ``end`` as zero-based word
      offsets, its rule's ``label``, ``priority`` and ``base``, and a ``suppressed`` flag;
    - ``labels``: the sorted, distinct labels of base-rule matches and unsuppressed matches;
    - ``score``: the highest reported priority, scaled from 0.25 for a mention to 1 for exact terms.

    Text that is null or contains no words has no detections and scores 0.
    """
    rule_records = [
        rule._asdict()
        | {"pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])", "number": index}
        for index, rule in enumerate(rules)
    ]
    # Spark constant-folds these, so the plan size does not grow with the number of rules.
    all_rules = F.from_json(F.lit(json.dumps(rule_records)), _RULE_LIST)
    keywords = F.from_json(
        F.lit(json.dumps(sorted({r.keyword for r in rules}))), "array<string>"
    )
    levels = sorted({rule.priority for rule in rules})

    def detect_notices(doc_keywords: Column) -> Column:
        candidate_rules = F.filter(
            all_rules, lambda rule: F.array_contains(doc_keywords, rule["keyword"])
        )
        matches = let(
            F.array_join("words", " "),
            lambda text: F.flatten(
                F.transform(
                    candidate_rules, lambda rule: _find_rule_matches(text, rule)
                )
            ),
        )
        return F.when(
            F.size(doc_keywords) > 0, _resolve_overlaps(matches, levels)
        ).otherwise(F.array())

    words = F.array_remove(F.split(F.lower(text_or_empty()), _SEPARATORS), "")
    detections = let(F.array_intersect("words", keywords), detect_notices)
    reported = F.filter(
        "detections",
        lambda d: d["base"] | (~d["suppressed"] & (d["label"] != NO_LABEL)),
    )
    max_priority = F.coalesce(F.array_max(reported["priority"]), F.lit(0))
    n_words = F.size("words").cast("long")
    return (
        on_all_cores(docs.select("doc_id", "text"))
        .select("doc_id", evaluate_once(words=words))
        .select("doc_id", evaluate_once(n_words=n_words, detections=detections))
        .withColumns(
            {
                "labels": F.sort_array(F.array_distinct(reported["label"])),
                "score": F.least(max_priority / TERMS, F.lit(1.0)),
            }
        )
    )


def _find_rule_matches(text: Column, rule: Column) -> Column:
    def count_spaces(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    return F.transform(
        find_match_spans(text, rule["pattern"], width=count_spaces),
        lambda match: F.struct(
            match["start"].alias("start"),
            (match["end"] + 1).alias("end"),
            *(
                rule[name].alias(name)
                for name in ("number", "label", "priority", "base")
            ),
            F.lit(False).alias("suppressed"),
        ),
    )


def _resolve_overlaps(found: Column, levels: Sequence[int]) -> Column:
    """Flag suppressed matches with one sweep per priority level, avoiding pairwise comparison."""

    def with_sort_key(match: Column) -> Column:
        # Sort each match after all matches that contain it and take precedence.
        sort_key = F.array(match["start"], -match["end"], match["number"])
        return F.struct(sort_key.alias("order"), match.alias("match"))

    sorted_matches = F.sort_array(F.transform(found, with_sort_key))["match"]
    return F.sort_array(
        F.aggregate(
            F.lit(list(levels)).cast("array<int>"),
            sorted_matches,
            _suppress_at_priority,
        )
    )


def _suppress_at_priority(found: Column, level: Column) -> Column:
    """Flag the matches that are suppressed by a match with priority ``level``."""

    def exclusive_prefix_max(
        matches: Column, value_fn: Callable[[Column], Column]
    ) -> Column:
        min_int = F.lit(-(2**31))
        level_values = F.transform(
            matches,
            lambda m: F.when(m["priority"] == level, value_fn(m)).otherwise(min_int),
        )
        return F.array_prepend(prefix_scan(level_values, F.greatest), min_int)

    def flag_suppressed(
        match: Column, index: Column, max_ends: Column, neg_next_starts: Column
    ) -> Column:
        max_prev_end = max_ends[index]
        has_overlap = (max_prev_end > match["start"]) | (
            neg_next_starts[index + 1] > -match["end"]
        )
        overlaps_higher = (match["priority"] < level) & has_overlap
        is_contained = (match["priority"] == level) & (max_prev_end >= match["end"])
        return match.withField(
            "suppressed", match["suppressed"] | overlaps_higher | is_contained
        )

    # Negate the start offsets so that the running maximum picks the nearest following start.
    flagged = let(
        F.array(
            exclusive_prefix_max(found, lambda match: match["end"]),
            F.reverse(
                exclusive_prefix_max(F.reverse(found), lambda match: -match["start"])
            ),
        ),
        lambda bounds: F.transform(
            found, lambda match, i: flag_suppressed(match, i, bounds[0], bounds[1])
        ),
    )
    return F.when(F.size(found) > 1, flagged).otherwise(found)
