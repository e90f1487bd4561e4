"""Rule-based detection of licence names and notices, using only native DataFrame operations.

Text is normalized to lower-cased words, so punctuation and line breaks are ignored. A rule's regex runs only on texts
that contain its keywords, so most texts skip every rule. Overlapping detections are then resolved: a detection
contained in another is suppressed, and for partial overlaps the earlier rule takes precedence. Only the detections are
shuffled, never the texts.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    forall,
    from_json,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillcast.llm.license_rules import RULES, LicenseRule
from tillcast.llm.texts import sanitized_text

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The only non-ASCII letters whose lower-case form contains an ASCII letter: the Kelvin sign and the dotted capital I.
_NON_ASCII_CAPITALS = "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
_RULE_SCHEMA = "priority int, label string, pattern string, confidence double, base boolean, keywords array<string>"
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all licence ``detections``, sorted by position, for each document.

    Each detection has zero-based ``first_word`` and ``last_word`` offsets, its rule's ``priority`` (index in
    ``rules``), ``label``, ``confidence`` and ``base`` flag, and whether it is ``suppressed`` by another detection.

    Null text is treated as empty and has no detections. A null id is treated like any other id. Rows with the same id
    and text are deduplicated, while rows that share only the id are reported separately. Empty input gives empty
    output.
    """
    detections = (
        _extract_detections(_prefilter_rules(docs, rules))
        .repartition(*_DOCUMENT_COLUMNS)
        .distinct()
    )
    first_word = col("first_word")
    last_word = col("last_word")
    priority = col("priority")
    span_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy(
        first_word, last_word.desc(), priority
    )
    max_previous_end = F.max(last_word).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    detections = detections.withColumn(
        "contained", coalesce(max_previous_end >= last_word, lit(False))
    )

    # Overlapping detections share a word, so suppress any detection that lacks the top priority on one of its words.
    detection_words = detections.withColumn(
        "word", explode_outer(when(~col("contained"), sequence(first_word, last_word)))
    )
    is_outranked = (
        F.min(priority).over(Window.partitionBy(*_DOCUMENT_COLUMNS, "word")) < priority
    )
    detection_words = detection_words.withColumn(
        "lost", col("contained") | is_outranked
    )
    detections = detection_words.groupBy(*detections.columns).agg(
        bool_or("lost").alias("suppressed")
    )
    detection_struct = when(
        first_word.isNotNull(),
        struct(
            first_word, last_word, priority, "label", "confidence", "base", "suppressed"
        ),
    )
    return (
        detections.groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list(detection_struct)).alias("detections"))
        .drop("text_hash")
    )


def _prefilter_rules(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per document and ``rule`` whose keywords it contains, with the normalized text in ``spaced``.

    A document with no candidate rules gets a single row with a null ``rule``.
    """
    text = sanitized_text()
    for capital in _NON_ASCII_CAPITALS:
        text = replace(text, lit(capital), lit("\N{REPLACEMENT CHARACTER}"))
    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    tokenized = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), words.alias("words")
    )
    keywords = _typed_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}),
        "array<string>",
    )
    tokenized = tokenized.withColumn("keywords", array_intersect("words", keywords))

    rule_records = [
        {"priority": priority, "keywords": rule.keywords, **rule._asdict()}
        for priority, rule in enumerate(rules)
    ]
    all_rules = _typed_literal(rule_records, f"array<struct<{_RULE_SCHEMA}>>")
    has_keyword = size("keywords") > 0
    candidate_rules = F.filter(
        all_rules,
        lambda rule: forall(
            rule["keywords"], lambda word: array_contains("keywords", word)
        ),
    )
    normalized_text = when(
        has_keyword, concat(lit(" "), array_join("words", " "), lit(" "))
    )
    tokenized = tokenized.withColumns(
        {"n_words": size("words").cast("long"), "spaced": normalized_text}
    )
    return tokenized.select(
        *_DOCUMENT_COLUMNS,
        "spaced",
        explode_outer(when(has_keyword, candidate_rules)).alias("rule"),
    )


def _extract_detections(candidates: DataFrame) -> DataFrame:
    """Return one row per regex match.

    Matches are wrapped in angle brackets to find their word offsets. This is safe because words never contain brackets.
    """
    pattern = concat(lit(" ("), "rule.pattern", lit(")(?= )"))
    bracketed_words = split(trim(regexp_replace("spaced", pattern, lit(" <$1>"))), " ")
    matches = candidates.withColumn(
        "marked", when(regexp_like("spaced", pattern), bracketed_words)
    )

    def find_offsets(bracket: str) -> Column:
        return array_compact(
            transform(
                "marked", lambda word, offset: when(word.contains(bracket), offset)
            )
        )

    spans = arrays_zip(
        find_offsets("<").alias("first_word"), find_offsets(">").alias("last_word")
    )
    return matches.select(*_DOCUMENT_COLUMNS, inline_outer(spans), "rule.*").drop(
        "pattern", "keywords"
    )


def _typed_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
