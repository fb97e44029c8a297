"""Quality rules: does a text look like the running prose of some language?

Each language gets a reference with two histograms, one of character classes and one of its most
common words, with one more bin for words of marks alone and one for all others. A document is
rejected if its own histograms are too far from every reference by Jensen-Shannon distance. A short
text strays by chance alone, so a histogram is judged only from a minimum length on, and the limit
is widened by the sampling noise expected for the text's number of words.

Everything is done by built-in functions, and judging shuffles nothing.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode_outer,
    floor,
    from_json,
    greatest,
    inline,
    length,
    lit,
    log2,
    nvl,
    row_number,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pagetide.functions.columns import evaluate_once, with_column_evaluated_once
from pagetide.llm import text_statistics as statistics
from pagetide.llm.corpus import doc_id, text_or_empty
from pagetide.llm.text_statistics import CHARACTER_CLASSES
from pagetide.workspace import staged

COMMON_WORDS = 24
MIN_REFERENCE_DOCUMENTS = 10
MAX_LANGUAGES = 512

# The bin of the words that have neither a letter nor a digit. No word is spelled like this.
PUNCTUATION_TOKEN = " "

# A text is dominant if so many like it would fill its language, which also bounds their number.
_MAX_DOMINANT_TEXTS = 200
# Weights are whole numbers, so that their sums do not depend on the order of adding.
_FULL_WEIGHT = 1000


@dataclass(frozen=True)
class QualityThresholds:
    """When a document is rejected. Distances run from 0, for equal histograms, to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.3
    # A histogram of fewer characters or words than this is not judged.
    min_judged_characters: int = 200
    min_judged_words: int = 50
    # The squared limits are raised by this many times the divergence that chance gives.
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageReference:
    """A language's shares of ``CHARACTER_CLASSES``, and the shares of its common words."""

    lang: str
    class_shares: tuple[float, ...]
    word_shares: dict[str, float]


def fit_references(
    docs: DataFrame,
    common_words: int = COMMON_WORDS,
    min_documents: int = MIN_REFERENCE_DOCUMENTS,
) -> list[LanguageReference]:
    """A reference for each ``lang`` with at least ``min_documents`` texts, from all of its texts.

    Junk among them does little harm: class shares are medians over distinct texts, only words made
    of letters can be common words, and a text with very many copies counts once. Null languages and
    empty texts are left out. References become constants of the plan, so more than
    ``MAX_LANGUAGES`` of them raise ``ValueError``.
    """
    texts = docs.select(col("lang").cast("string"), text_or_empty())
    texts = texts.filter("lang IS NOT NULL AND text != ''").withColumn(
        "hash", xxhash64("text")
    )
    with staged(_distinct_profiles(texts), "text-profiles") as profiles:
        medians = array(*map(F.median, CHARACTER_CLASSES)).alias("medians")
        languages = (
            profiles.groupBy("lang")
            .agg(medians, F.sum("copies").alias("rows"), count("*").alias("texts"))
            .filter((col("texts") >= min_documents) & (array_max("medians") > 0))
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} frequent values")
        rows = {language["lang"]: language["rows"] for language in languages}
        shares = _common_word_shares(
            _with_text_weights(texts, profiles, rows), common_words
        )
    return [
        LanguageReference(
            lang, tuple(median / sum(medians) for median in medians), shares[lang]
        )
        for lang, medians, *_ in languages
    ]


def evaluate_documents(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The counts, distances and verdict for each row of ``(doc_id, text, lang)``.

    ``word_chars`` counts the code points in words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in three-word windows that occur more than once. ``base_failed`` marks too few words or
    too much repetition. ``kept`` also needs both histograms near those of ``nearest_lang``.

    A null text counts as empty and fails. A wrong or null ``lang`` does no harm, since any
    reference may vouch for a text. The words of a language without a reference are not judged, and
    with no references at all the distances are null and only the base rules apply. Rows are judged
    one by one, so repeats get equal verdicts. Further columns are ignored.
    """
    return docs.select(doc_id(), inline(array(_evaluate_rules(references, limits))))


def filter_by_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with all their columns."""
    return docs.filter(_evaluate_rules(references, limits)["kept"])


def jensen_shannon_distance(shares: Column, others: Column) -> Column:
    """The distance, in base 2, of two arrays of shares that each add up to 1."""

    def term(one: Column, other: Column) -> Column:
        return when(one > 0, one * log2(2 * one / (one + other))).otherwise(0.0)

    terms = zip_with(
        shares, others, lambda one, other: term(one, other) + term(other, one)
    )
    return sqrt(greatest(_array_sum(terms) / 2, lit(0.0)))


def _distinct_profiles(texts: DataFrame) -> DataFrame:
    """Each distinct text's ``copies`` and its share of each of ``CHARACTER_CLASSES``."""
    sized = texts.withColumn("size", length("text"))
    counted = with_column_evaluated_once(
        sized, "counts", statistics.character_counts(col("text"))
    )
    # Rounding leaves an exact median at most 1,001 values to count, however large the corpus is.
    shares = [
        F.round(col("counts")[c] / col("size"), 3).alias(c) for c in CHARACTER_CLASSES
    ]
    return counted.groupBy("lang", "hash", *shares).agg(count("*").alias("copies"))


def _with_text_weights(
    texts: DataFrame, profiles: DataFrame, rows: dict[str, int]
) -> DataFrame:
    """The texts of the languages in ``rows``. The copies of a dominant one share a ``weight``."""
    rows_of = from_json(lit(json.dumps(rows)), "map<string, bigint>")[col("lang")]
    dominant = profiles.filter(col("copies") * _MAX_DOMINANT_TEXTS >= rows_of)
    return (
        texts.filter(col("lang").isin(list(rows)))
        .join(broadcast(dominant), ["lang", "hash"], "left")
        .withColumn("weight", floor(_FULL_WEIGHT / coalesce("copies", lit(1))))
    )


def _common_word_shares(
    texts: DataFrame, common_words: int
) -> dict[str, dict[str, float]]:
    counts = (
        texts.withColumn("word", explode_outer(statistics.split_words(col("text"))))
        .groupBy("lang", "word")
        .agg(F.sum(when(col("word").isNotNull(), col("weight"))).alias("uses"))
    )
    marks = try_divide(
        F.sum(when(_is_punctuation(col("word")), col("uses"))), F.sum("uses")
    )
    totals = counts.groupBy("lang").agg(
        F.sum("uses").alias("total"), marks.alias("marks")
    )
    # Ranking on this, rather than filtering, lets both branches read one shuffle of the counts.
    is_word = col("word").rlike(r"\A[\p{L}\p{M}]+\z")
    by_use = Window.partitionBy("lang").orderBy(is_word.desc(), desc("uses"), "word")
    common = (
        counts.select("*", when(is_word, col("word")).alias("spelling"))
        .withColumn("place", row_number().over(by_use))
        .filter(col("place") <= common_words)
        .join(totals, "lang")
        .select("lang", "place", "spelling", try_divide("uses", "total"), "marks")
    )
    shares = defaultdict(dict)
    for lang, _, word, share, marks in sorted(common.collect()):
        shares[lang][PUNCTUATION_TOKEN] = marks or 0.0
        if word is not None:
            shares[lang][word] = share
    return shares


def _is_punctuation(word: Column) -> Column:
    return ~word.rlike(r"[\p{L}\p{N}]")


def _evaluate_rules(
    references: Sequence[LanguageReference], limits: QualityThresholds
) -> Column:
    text = text_or_empty()
    lang = col("lang").cast("string")
    vocabulary = sorted(
        {word for reference in references for word in reference.word_shares}
    )
    has_reference = lang.isNull() | lang.isin(
        [reference.lang for reference in references]
    )

    def bin_of(word: Column) -> Column:
        return when(word.isin(vocabulary), word).when(
            _is_punctuation(word), PUNCTUATION_TOKEN
        )

    def measure(words: Column) -> Column:
        return struct(
            F.size(words).cast("long").alias("n_words"),
            length(text).cast("long").alias("n_chars"),
            statistics.character_counts(text).alias("classes"),
            statistics.repeated_word_count(words).cast("long").alias("n_repeat_words"),
            statistics.value_counts(array_compact(transform(words, bin_of))).alias(
                "uses"
            ),
            has_reference.alias("has_reference"),
        )

    def decide(found: Column, nearest: Column) -> Column:
        n_words = found["n_words"]
        repeated = found["n_repeat_words"]
        repetitive = 100 * repeated > limits.max_repeat_percent * n_words
        base_failed = (n_words < limits.min_words) | repetitive
        return struct(
            n_words.alias("n_words"),
            (found["n_chars"] - found["classes"]["space"]).alias("word_chars"),
            found["classes"]["symbol"].cast("long").alias("n_symbols"),
            statistics.duplicate_count(statistics.split_nonblank_lines(text))
            .cast("long")
            .alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & nvl(nearest["excess"] <= 1, lit(True))).alias("kept"),
            nearest["lang"].alias("nearest_lang"),
            nearest["character_distance"].alias("character_distance"),
            nearest["word_distance"].alias("word_distance"),
        )

    def judge(found: Column) -> Column:
        compared = transform(
            _references_to_literal(references),
            lambda each: _compare_to_reference(found, each, limits),
        )
        return evaluate_once(
            array_min(compared), lambda nearest: decide(found, nearest)
        )

    return evaluate_once(evaluate_once(statistics.split_words(text), measure), judge)


def _compare_to_reference(
    found: Column, reference: Column, limits: QualityThresholds
) -> Column:
    """Both distances to a reference, led by the ``excess``: the larger as a share of its limit."""
    n_chars, n_words = (
        greatest(found[size], lit(1)) for size in ("n_chars", "n_words")
    )
    classes = array(*(found["classes"][name] / n_chars for name in CHARACTER_CLASSES))
    words = transform(
        reference["words"], lambda word: nvl(found["uses"][word], lit(0)) / n_words
    )
    distances = array(
        jensen_shannon_distance(classes, reference["class_shares"]),
        jensen_shannon_distance(
            evaluate_once(words, _append_remainder_share),
            _append_remainder_share(reference["word_shares"]),
        ),
    )

    def widened(limit: float, free_bins: Column | int) -> Column:
        by_chance = free_bins / (8 * math.log(2) * n_words)
        return sqrt(limit**2 + limits.noise_allowance * by_chance)

    def weigh(distance: Column) -> Column:
        character_limit = widened(
            limits.max_character_distance, len(CHARACTER_CLASSES) - 1
        )
        word_limit = widened(limits.max_word_distance, F.size(reference["words"]))
        judge_words = (n_words >= limits.min_judged_words) & found["has_reference"]
        excess = greatest(
            when(
                n_chars >= limits.min_judged_characters, distance[0] / character_limit
            ),
            when(judge_words, distance[1] / word_limit),
            lit(0.0),
        )
        return struct(
            # All references within the limits tie here, and the distances choose among them.
            greatest(excess, lit(1.0)).alias("excess"),
            (distance[0] + distance[1]).alias("both"),
            reference["lang"].alias("lang"),
            distance[0].alias("character_distance"),
            distance[1].alias("word_distance"),
        )

    return evaluate_once(distances, weigh)


def _references_to_literal(references: Sequence[LanguageReference]) -> Column:
    entries = [
        {
            "lang": reference.lang,
            "class_shares": reference.class_shares,
            "words": list(reference.word_shares),
            "word_shares": list(reference.word_shares.values()),
        }
        for reference in references
    ]
    fields = "lang string, class_shares array<double>, words array<string>, word_shares array<double>"
    return from_json(lit(json.dumps(entries)), f"array<struct<{fields}>>")


def _append_remainder_share(shares: Column) -> Column:
    """The shares of some words, and that of all other words."""
    return concat(shares, array(greatest(1 - _array_sum(shares), lit(0.0))))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda so_far, number: so_far + number)
