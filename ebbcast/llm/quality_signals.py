"""Counts and shares that tell prose from junk, computed within each row by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbcast.llm.columns import SPACE, WORD, let, split_words

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each signal is the quotient of two counts. It lies between 0 and 1, and higher is more suspect.
SIGNALS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "stutters": ("n_stutters", "n_words"),
}


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _sliding_windows(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )


def _repeated_window_starts(windows: Column) -> Column:
    """The places, in order, of the windows that have an equal. Sorting brings equals together."""

    def with_an_equal(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda item, rank: (item["words"] == F.get(ranked, rank - 1)["words"])
            | (item["words"] == F.get(ranked, rank + 1)["words"]),
        )

    placed = F.transform(
        windows, lambda words, at: F.struct(words.alias("words"), at.alias("at"))
    )
    return F.sort_array(let(F.sort_array(placed), with_an_equal)["at"])


def _count_covered_words(starts: Column) -> Column:
    """The words in windows with those starts. ``least`` skips the null before the first."""
    fresh = F.transform(
        starts,
        lambda start, rank: F.least(
            start - F.get(starts, rank - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(fresh, F.lit(0), lambda total, more: total + more)


def _count_repeated_words(words: Column) -> Column:
    def count(windows: Column) -> Column:
        return F.when(
            _count_duplicates(windows) > 0,
            let(_repeated_window_starts(windows), _count_covered_words),
        )

    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, let(_sliding_windows(words), count)),
        F.lit(0),
    )


def text_counts(text: Column) -> Column:
    """All counts of a non-null text as one struct of bigints, in time n log n for n words."""

    def n_outside(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[{characters}]+", ""))

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": n_outside("^#*$%&|<>"),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": F.size(
                F.filter(words, lambda word, at: word == F.get(words, at - 1))
            ),
            "n_lines": F.size(lines),
            "n_capitals": n_outside(r"\P{Lu}"),
            "n_non_letters": n_outside(rf"\p{{L}}{SPACE}\p{{M}}"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda words: let(worded_lines, lambda lines: counts(words, lines)),
    )


def fails_base_rules() -> Column:
    """Whether the counts show too few words, or too many repeated ones, whatever the labels say."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def signal(name: str) -> Column:
    """One of the ``SIGNALS``, from the counts. It is 0 for a text without words."""
    return F.coalesce(F.try_divide(*SIGNALS[name]), F.lit(0.0))
