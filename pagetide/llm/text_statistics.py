"""Text statistics as native column expressions, with no Python UDFs or shuffles.

Each runs in time linear in the text length, or O(n log n) if it sorts the words.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pagetide.functions.columns import evaluate_once
from pagetide.llm.words import WORD_PATTERN

REPEAT_WINDOW = 3

# In Java regexes this matches only the six ASCII whitespace characters that separate words.
_SPACE = r"\s"

# Mutually exclusive character classes, excluding lowercase and "other".
_RARER_CLASSES = {
    "space": _SPACE,
    "upper": r"[\p{Lu}\p{Lt}]",
    "uncased": r"[\p{Lo}\p{Lm}\p{M}]",
    "digit": r"\p{N}",
    "symbol": r"[#*$%&|<>]",
    "punctuation": r"[\p{P}&&[^#*%&]]",
}
CHARACTER_CLASSES = ("lower", *_RARER_CLASSES, "other")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return array_remove(split(text, _SPACE), "")


def split_nonblank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def duplicate_count(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return evaluate_once(
        values, lambda array: size(array) - size(array_distinct(array))
    )


def character_counts(text: Column) -> Column:
    """Return a struct with the number of code points in each of ``CHARACTER_CLASSES``."""

    def count_rare_classes(remainder: Column) -> Column:
        counts = (
            (
                length(remainder) - length(regexp_replace(remainder, f"{pattern}+", ""))
            ).alias(name)
            for name, pattern in _RARER_CLASSES.items()
        )
        space_count = octet_length(text) - octet_length(replace(text, lit(" ")))
        return struct(
            *counts, length(remainder).alias("rest"), space_count.alias("blanks")
        )

    def add_derived_counts(counts: Column) -> Column:
        by_class = {name: counts[name] for name in _RARER_CLASSES}
        by_class["other"] = counts["rest"] - sum(by_class.values())
        by_class["lower"] = length(text) - counts["rest"] - counts["blanks"]
        by_class["space"] += counts["blanks"]
        return struct(*(by_class[name].alias(name) for name in CHARACTER_CLASSES))

    # Text is mostly lowercase letters and spaces, so strip those first to shorten the other scans.
    return evaluate_once(
        evaluate_once(regexp_replace(text, r"[\p{Ll} ]+", ""), count_rare_classes),
        add_derived_counts,
    )


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text."""

    def ngram_indices(start: Column) -> list[Column]:
        return [start, *(start + offset for offset in range(1, REPEAT_WINDOW))]

    def to_sort_key(start: Column) -> Column:
        digest = F.hash(*(words[index] for index in ngram_indices(start))).cast("long")
        return shiftleft(digest, 32).bitwiseOR(start)

    def to_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        phrase = concat_ws(" ", *(words[index] for index in ngram_indices(start)))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def has_same_hash(key: Column, other: Column) -> Column:
        return shiftright(key.bitwiseXOR(other), 32) == 0

    # Sorting integers is cheap. Only n-grams with a duplicate hash are then compared as strings.
    keys = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), to_sort_key)
    candidates = transform(_find_duplicates(keys, has_same_hash), to_ngram)
    starts = _find_duplicates(candidates, lambda a, b: a["phrase"] == b["phrase"])[
        "start"
    ]
    covered = flatten(transform(starts, lambda start: F.array(*ngram_indices(start))))
    return when(size(words) > REPEAT_WINDOW, size(array_distinct(covered))).otherwise(0)


def value_counts(values: Column) -> Column:
    """Return a map from each distinct array element to its number of occurrences."""

    def count_runs(ordered: Column) -> Column:
        def end_of_run(value: Column, index: Column) -> Column:
            return when(~value.eqNullSafe(get(ordered, index + 1)), index + 1)

        def to_map(ends: Column) -> Column:
            def run_length(end: Column, run_index: Column) -> Column:
                return end - coalesce(get(ends, run_index - 1), lit(0))

            lengths = transform(ends, run_length)
            return map_from_arrays(
                transform(ends, lambda end: ordered[end - 1]), lengths
            )

        return evaluate_once(
            F.filter(transform(ordered, end_of_run), lambda end: end.isNotNull()),
            to_map,
        )

    return evaluate_once(sort_array(values), count_runs)


def _find_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements that match another element. Matches must be adjacent after sorting."""

    def find_adjacent_matches(ordered: Column) -> Column:
        def matches_previous(index: Column) -> Column:
            return is_match(get(ordered, index), get(ordered, index - 1))

        match_indices = F.filter(sequence(lit(0), size(ordered)), matches_previous)
        pairs = flatten(
            transform(match_indices, lambda index: F.array(index - 1, index))
        )
        return transform(array_distinct(pairs), lambda index: ordered[index])

    return evaluate_once(sort_array(values), find_adjacent_matches)
