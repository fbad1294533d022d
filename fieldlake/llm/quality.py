"""Line-level quality filtering: drop non-prose lines, then drop documents that lost too much text.

All transformations are row-wise and require no shuffle.
"""

import re
from collections.abc import Callable
from functools import reduce
from operator import or_
from string import whitespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.expressions import first_true_name, let, alias_columns
from fieldlake.llm.frames import null_to_empty, utf8_bytes, word_count

_SYMBOLS = "#*$%&|<>"
SYMBOL = f"[{_SYMBOLS}]"
REPEAT_WINDOW = 5

# A line consisting only of one of these phrases is a link or button.
NAVIGATION_PHRASES = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Boilerplate phrases found in legal and technical notices.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Words that refer to the site or its reader. They distinguish a notice from an article about one.
NOTICE_CUES = (
    "copyright",
    "our",
    "please",
    "this page",
    "this site",
    "this website",
    "we",
    "you",
    "your",
)
_MAX_NOTICE_LENGTH = 300
_MIN_NOTICE_RATIO = 0.25
_MIN_MENU_LABELS = 5
_MIN_CAPITALISED_RATIO = 0.8

# Sentence terminators. Those in the second group do not require a trailing space.
_SPACED_STOPS = ".!?…।؟۔։"
_UNSPACED_STOPS = "。！？።။។།"
_CLOSING_PUNCTUATION = "\"'”’»)]"
# A terminator and any closing quotes or brackets, followed by whitespace or the end of the line.
_SENTENCE_END = (
    rf"[{_SPACED_STOPS}][\Q{_CLOSING_PUNCTUATION}\E]*+(?:\s|\z)|[{_UNSPACED_STOPS}]"
)
# Thai and Lao have no full stop and put spaces between clauses, so a long run counts as a sentence.
_UNPUNCTUATED_SCRIPT_RUN = r"[\u0E01-\u0EFF]{20}"
_CAPITALISED_WORD = r"(?<!\S)\p{Lu}"
_TRIPLE_WORD_REPEAT = r" (\S++) \1 \1(?!\S)"
_SEPARATORS = "|>»›·•/"
_MENU_SEPARATOR = rf"\s[{_SEPARATORS}](?=\s|\z)"
# Invalid UTF-8 that decodes to one character on the JVM but several in Python.
_ENCODED_SURROGATE = re.compile(rb"\xed[\xa0-\xbf][\x80-\xbf]?")

_METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")
_CLEANING_COLUMNS = ("n_dup_lines", "clean_text", "line_faults", "lost_share")
_VERDICT_COLUMNS = ("base_failed", "kept")


def _phrase_pattern(phrases: tuple[str, ...]) -> str:
    return rf"(?i)\b(?:{'|'.join(phrases)})\b"


def _any_character_matches(
    characters: str, predicate: Callable[[str], Column]
) -> Column:
    return reduce(or_, map(predicate, characters))


def _is_boilerplate_notice(line: Column) -> Column:
    """Match short lines with a high boilerplate ratio, or a boilerplate phrase and a notice cue."""
    length = F.length(line)
    pattern = _phrase_pattern(BOILERPLATE_PHRASES)
    meets_ratio = (
        length - F.length(F.regexp_replace(line, pattern, ""))
        >= _MIN_NOTICE_RATIO * length
    )
    has_notice_wording = line.rlike(pattern) & (
        meets_ratio | line.rlike(f"©|{_phrase_pattern(NOTICE_CUES)}")
    )
    return (length <= _MAX_NOTICE_LENGTH) & (
        line.rlike(r"\A\s*+©") | has_notice_wording
    )


def _has_terminal_punctuation(line: Column) -> Column:
    """Check for a trailing sentence terminator without a regex, which would scan the whole line."""
    trimmed = F.rtrim(line, F.lit(whitespace))
    one = F.lit(1)
    unquoted = F.rtrim(trimmed, F.lit(_CLOSING_PUNCTUATION))
    return F.right(unquoted, one).isin(*_SPACED_STOPS) | F.right(trimmed, one).isin(
        *_UNSPACED_STOPS
    )


def _is_unseparated_menu(line: Column) -> Column:
    """Match menus without separators: mostly capitalised words and no terminal punctuation."""
    return ~_has_terminal_punctuation(line) & let(
        F.regexp_count(line, F.lit(_CAPITALISED_WORD)),
        lambda n_matches: (n_matches >= _MIN_MENU_LABELS)
        & (n_matches >= _MIN_CAPITALISED_RATIO * word_count(line)),
    )


def first_failed_line_rule(line: Column) -> Column:
    """Return the first navigation, boilerplate or punctuation rule that a line fails, or null.

    Regexes, trims and length calls each scan the whole line, so cheaper checks run first.
    """

    def matches_frequently(
        pattern: str, trigger_chars: str, min_matches: int, chars_per_match: int
    ) -> Column:
        """Check a pattern's match count and density. Matches must contain a trigger character."""
        return _any_character_matches(trigger_chars, line.contains) & let(
            F.regexp_count(line, F.lit(pattern)),
            lambda n_matches: (n_matches >= min_matches)
            & (n_matches >= F.length(line) / chars_per_match),
        )

    is_unterminated = ~_any_character_matches(
        _SPACED_STOPS + _UNSPACED_STOPS, line.endswith
    )
    return F.when(
        line.rlike(r"\S"),
        first_true_name(
            menu=matches_frequently(
                _MENU_SEPARATOR, _SEPARATORS, min_matches=2, chars_per_match=30
            ),
            link=line.rlike(rf"(?i)\A\W*+(?:{'|'.join(NAVIGATION_PHRASES)})\W*+\z"),
            notice=_is_boilerplate_notice(line),
            stutter=matches_frequently(
                _TRIPLE_WORD_REPEAT, " ", min_matches=2, chars_per_match=80
            ),
            symbols=matches_frequently(
                SYMBOL, _SYMBOLS, min_matches=3, chars_per_match=10
            ),
            exclamations=matches_frequently(
                r"[!?]{2,}", "!?", min_matches=2, chars_per_match=30
            ),
            no_sentence_end=is_unterminated
            & ~line.rlike(_SENTENCE_END)
            & ~line.rlike(_UNPUNCTUATED_SCRIPT_RUN),
            labels=is_unterminated & _is_unseparated_menu(line),
        ),
    )


def _deduplicate_lines(lines: Column) -> Column:
    """Keep the first occurrence of each line. All blank lines are kept to preserve layout."""
    tagged_lines = F.transform(
        lines,
        lambda line, i: F.when(line.rlike(r"\S"), line).otherwise(
            F.concat_ws("\n", line, i)
        ),
    )
    return F.transform(
        F.array_distinct(tagged_lines), lambda line: F.substring_index(line, "\n", 1)
    )


def _clean_lines(lines: Column) -> Column:
    def count_chars(line_array: Column) -> Column:
        return F.aggregate(
            line_array, F.lit(0), lambda acc, line: acc + F.length(F.trim(line))
        )

    def build_result(checked_lines: Column) -> Column:
        valid_lines = F.filter(checked_lines, lambda x: x["fault"].isNull())["line"]
        has_dropped_lines = F.size(valid_lines) < F.size(lines)
        retained_ratio = F.when(
            has_dropped_lines,
            F.try_divide(count_chars(valid_lines), count_chars(lines)),
        )
        return F.struct(
            *alias_columns(
                n_dup_lines=(F.size(lines) - F.size(checked_lines)).cast("long"),
                clean_text=F.array_join(valid_lines, "\n"),
                line_faults=F.array_compact(checked_lines["fault"]),
                lost_share=1 - F.coalesce(retained_ratio, F.lit(1.0)),
            )
        )

    def check_line(line: Column) -> Column:
        return F.struct(*alias_columns(line=line, fault=first_failed_line_rule(line)))

    return let(F.transform(_deduplicate_lines(lines), check_line), build_result)


def _count_repeated_window_words(words: list[bytes]) -> int:
    starts = range(len(words) - REPEAT_WINDOW + 1)
    last_start_by_window = dict(
        zip(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))), starts)
    )
    if len(last_start_by_window) == len(starts):
        return 0
    earlier_starts = set(starts).difference(last_start_by_window.values())
    last_starts = {
        last_start_by_window[tuple(words[i : i + REPEAT_WINDOW])]
        for i in earlier_starts
    }
    repeat_starts = sorted(earlier_starts | last_starts)
    return REPEAT_WINDOW + sum(
        min(b - a, REPEAT_WINDOW) for a, b in zip(repeat_starts, repeat_starts[1:])
    )


def _compute_metrics(text: bytes) -> tuple[int, int, int, int]:
    """Compute ``_METRIC_COLUMNS`` for a text. The counts are cheap once it is split into words."""

    def count_chars(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    words = text.split()
    length = len(_ENCODED_SURROGATE.sub(b"?", text).decode(errors="replace"))
    n_repeat_words = _count_repeated_window_words(words)
    return (
        len(words),
        length - count_chars(whitespace),
        count_chars(_SYMBOLS),
        n_repeat_words,
    )


def _measure_all(texts: pa.Array) -> pa.Array:
    metrics_type = pa.struct([(name, pa.int64()) for name in _METRIC_COLUMNS])
    return pa.array([_compute_metrics(text.as_py()) for text in texts], metrics_type)


def assess_quality(
    docs: DataFrame,
    max_lost_share: float = 0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add quality metrics for ``text``, the cleaned text and pass/fail flags to every row.

    Metrics computed on the original text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_repeat_words``: words inside a five-word window that occurs more than once;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.

    ``clean_text`` excludes duplicate lines and lines flagged by ``first_failed_line_rule``, with
    the failed rules listed in ``line_faults``. ``lost_share`` is the fraction of characters removed
    by both steps. ``base_failed`` flags texts that are too short or too repetitive. ``kept`` is
    true when ``base_failed`` is false and ``lost_share`` does not exceed ``max_lost_share``.

    Null text is treated as empty and is not kept. Rows are evaluated independently, with no length
    limit, so duplicate rows are preserved and empty input gives empty output. Input columns with
    the same name as an added column are replaced; all others pass through.
    """
    text = null_to_empty("text")
    metrics_udf = F.arrow_udf(
        _measure_all, ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    )
    metrics = metrics_udf(utf8_bytes("text"))
    metrics_df = docs.drop(
        *_METRIC_COLUMNS, *_CLEANING_COLUMNS, *_VERDICT_COLUMNS
    ).select("*", *(metrics[name].alias(name) for name in _METRIC_COLUMNS))
    cleaned_df = metrics_df.select(
        "*", F.inline(F.transform(F.array(F.split(text, "\n")), _clean_lines))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    # Avoid a conjunction here: a downstream filter would split it and evaluate its inputs twice.
    is_kept = F.greatest(F.col("lost_share") > max_lost_share, base_failed) == F.lit(
        False
    )
    return cleaned_df.select("*", *alias_columns(base_failed=base_failed, kept=is_kept))


def clean_documents(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Return rows that pass ``assess_quality``, with their original columns and cleaned ``text``."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    cleaned_row = F.col("row").withField("text", F.col("clean_text")).alias("row")
    return (
        assess_quality(packed_df, **thresholds)
        .filter("kept")
        .select(cleaned_row)
        .select("row.*")
    )
