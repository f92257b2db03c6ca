"""Text statistics computed with built-in Spark expressions, without Python UDFs or shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgersift.llm.columns import let, sanitize_text, expand_struct

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Language-independent ratios available to rules, as (numerator, denominator) column names.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add count columns computed over each document's full text. All counts are zero for null or blank text.

    ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total length in code points.
    ``n_symbols``, ``n_capitals`` and ``n_non_letters``: symbols, uppercase letters and non-letters within words.
    ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    ``n_repeat_words``: words covered by a repeated five-word n-gram, including its first occurrence.
    ``n_doubled_words``: words identical to the preceding word.
    """
    return expand_struct(documents, let(sanitize_text(), _compute_text_counts))


def ratio(name: str) -> Column:
    """Compute the named ``RATIOS`` entry from the ``with_statistics`` columns, or zero if the denominator is zero."""
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(col(denominator), lit(1))


def _compute_text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW,
                let(_word_windows(words), _count_repeated_words),
            ).otherwise(0),
            "n_lines": size(lines),
            "n_doubled_words": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]")),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in count_exprs.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _word_windows(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        return concat_ws(
            " ", *[get(words, start + offset) for offset in range(REPEAT_WINDOW)]
        )

    return transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_window)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_windows, index - 1)
            next_entry = get(sorted_windows, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(REPEAT_WINDOW))
        )

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
