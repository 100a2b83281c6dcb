"""Line-level quality filtering: drop non-prose lines, then flag documents that lose too much."""

from __future__ import annotations

import functools
import operator
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    split,
    try_divide,
    when,
)

from reelwise.llm.columns import (
    has_word,
    let,
    pack_columns,
    apply_row_udf,
    make_struct,
    unpack_columns,
    to_utf8_bytes,
    with_struct_fields,
)
from reelwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Terminal punctuation in Latin, CJK, Arabic or Indic script, or a trailing colon or semicolon.
# A period inside a word, as in a URL or a number, does not match.
SENTENCE_END = (
    r"(?:[.!?…؟۔।][\"'”’»)\]]*+(?=\s|$)|[。！？][」』）”]*+|[:;：；](?=\s*+$))"
)
SYMBOL_RUN = r"[!?#*$%&~^=+<>]{2,}"
# Pipes, bullets and arrows separate menu items. Slashes and dashes count only before a capital.
MENU_SEPARATOR = r"[|¦•·›»>/–-]\s(?:(?<![/–-]\s)|(?<=\s.\s)(?=\p{Lu}))"
ROW_OF_LABELS = r"^\s*+(?:\p{Lu}\p{Ll}++\b\s*+){4,}+\W*+$"
# Phrases treated as navigation when they make up the entire line.
MENU_PHRASES = (
    "home",
    "menu",
    "search",
    "next( page)?",
    "previous( page)?",
    "back to top",
    "skip to (main )?content",
    "read more",
    "learn more",
    "click here",
    "(log|sign) ?(in|out|up)",
    "share( this)?",
)
# A line must contain one of these keywords to be classified as boilerplate.
NOTICE_TOPICS = (
    *("cookie", "privacy", "terms of", "javascript", "newsletter", "lorem ipsum"),
    *("©", "copyright", "reserv", "réserv", "vorbehalten"),
)
# Patterns typical of site notices. A match counts the whole sentence as boilerplate.
NOTICE_CUES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "©",
    r"^\W*copyright\b(\W+\w+){0,4}\W+\d{4}\b",
    r"\b(we|our|site|website)( \w+){0,4} (use|uses|using)( \S+){0,3} cookies",
    r"\bour (privacy|cookie|terms|newsletter)",
    r"\bby (continuing|clicking|using (this|our))",
    r"\byou (agree|accept|consent)\b",
    r"\byour (consent|preferences|settings)",
    "(enable|turn on|requires) javascript",
    "lorem ipsum",
)
# Legal page titles. Regular prose can mention them, so only the match counts as boilerplate.
NOTICE_NAMES = "(privacy|cookie) (policy|notice|settings)|terms of (use|service)"
NOTICE_SHARE = 1 / 3
# Density threshold: prose has far fewer than one symbol run or menu separator per this many chars.
CHARS_PER_MARK = 30

LineRule = Callable[[Column], Column]


def fails_punctuation(line: Column) -> Column:
    """Flag lines that are mostly unterminated text or dense with symbol runs like ``$$$``."""
    terminated = regexp_extract(line, f"(?s)^.*{SENTENCE_END}", 0)
    return (2 * length(terminated) < length(rtrim(line))) | _has_dense_matches(
        SYMBOL_RUN, line
    )


def is_navigation(line: Column) -> Column:
    """Flag menus of short items or capitalised labels, and standalone phrases like "Read more"."""
    phrase_pattern = rf"^\W*+(?i:{'|'.join(MENU_PHRASES)})\W*+$"
    is_menu_text = line.rlike(f"(?U){ROW_OF_LABELS}") | line.rlike(
        f"(?U){phrase_pattern}"
    )
    return is_menu_text | _has_dense_matches(MENU_SEPARATOR, line)


def is_boilerplate(line: Column) -> Column:
    """Flag lines of any length that are at least one third legal, cookie or subscription notices."""

    def count_notice_chars(sentence: Column) -> Column:
        page_titles = array_join(regexp_extract_all(sentence, lit(NOTICE_NAMES), 0), "")
        return length(
            when(sentence.rlike("|".join(NOTICE_CUES)), sentence).otherwise(page_titles)
        )

    def is_notice(text: Column) -> Column:
        sentences = split(text, r"(?<=[.!?])\s")
        n_notice_chars = aggregate(
            sentences, lit(0), lambda acc, x: acc + count_notice_chars(x)
        )
        has_keyword = functools.reduce(operator.or_, map(text.contains, NOTICE_TOPICS))
        return has_keyword & (n_notice_chars >= NOTICE_SHARE * length(text))

    return let(lower(line), is_notice)


@dataclass(frozen=True)
class QualityRules:
    """Line-level filter rules and document-level rejection thresholds."""

    line_rules: Sequence[LineRule] = (fails_punctuation, is_navigation, is_boilerplate)
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Clean each text line by line and flag whether the document passes the quality checks.

    Adds these metrics, computed on the original text:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in n-grams that occur more than once in the text;
    - ``base_failed``: whether the text has too few words or too much repetition.

    Also adds ``clean_text`` (the text without lines that fail a rule), ``n_failed_lines``,
    ``lost_share`` (the fraction of line characters removed) and ``kept`` (the base checks pass and
    ``lost_share`` is within its limit). Values exactly at a threshold pass. Blank lines are
    preserved. Null text is treated as empty and rejected. Rows are processed independently and in
    full, with no shuffle, so duplicate rows get the same result and empty input returns no rows.
    Existing columns with the same name as an output column are overwritten.
    """
    df = pack_columns(
        documents, text=coalesce(col(text_column).cast("string"), lit(""))
    )
    metrics = apply_row_udf(
        functools.partial(_compute_metrics, window=rules.repeat_window),
        ", ".join(f"{name} bigint" for name in METRIC_NAMES),
        to_utf8_bytes(col("text")),
    )
    df = df.withColumn("measures", metrics).select("*", "measures.*")
    df = with_struct_fields(df, _clean_lines(col("text"), rules.line_rules))

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    df = df.withColumns({"base_failed": base_failed, "kept": is_kept})
    result_columns = "base_failed", "kept", "n_failed_lines", "lost_share", "clean_text"
    return unpack_columns(df, documents, *METRIC_NAMES, *result_columns)


def _has_dense_matches(pattern: str, line: Column) -> Column:
    return regexp_count(line, lit(pattern)) >= greatest(
        lit(2), length(line) / CHARS_PER_MARK
    )


def _clean_lines(text: Column, line_rules: Sequence[LineRule]) -> Column:
    def is_valid_line(line: Column) -> Column:
        failures = (coalesce(rule(line), lit(False)) for rule in line_rules)
        return ~(has_word(line) & functools.reduce(operator.or_, failures, lit(False)))

    def build_result(lines: Column, valid_lines: Column) -> Column:
        chars_before, chars_after = (
            length(array_join(arr, "")) for arr in (lines, valid_lines)
        )
        return make_struct(
            clean_text=array_join(valid_lines, "\n"),
            n_failed_lines=(size(lines) - size(valid_lines)).cast("bigint"),
            lost_share=coalesce(1 - try_divide(chars_after, chars_before), lit(0.0)),
        )

    return let(
        split(text, "\n"),
        lambda lines: let(
            F.filter(lines, is_valid_line),
            lambda valid_lines: build_result(lines, valid_lines),
        ),
    )


def _compute_metrics(text: bytes, window: int) -> tuple[int, ...]:
    """Compute the values for ``METRIC_NAMES``.

    The n-gram check already splits the text, so doing the simple counts here saves four SQL scans.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(words, window),
    )


def _count_repeat_words(words: list[bytes], width: int) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(width))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    n_covered = end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + width - max(start, end)
            end = start + width
    return n_covered
