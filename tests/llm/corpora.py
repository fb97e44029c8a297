"""Small test corpora and pure-Python helpers for computing expected results.

All texts in this module are synthetic.
"""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Two synthetic languages, each with its stop words and the syllables used to build other words.
LANGUAGES = {
    "ka": (
        ["ta", "ko", "mi", "na"],
        ["ka", "ki", "ku", "to", "ra", "mu", "shi", "no", "ya"],
    ),
    "vr": (
        ["und", "ver", "es", "ob"],
        ["str", "öl", "berg", "wel", "pf", "ech", "zw", "ig", "ül"],
    ),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document node rank version starts cut removed hash bytes slot entry name part lane ids "
    "score features label place size counts words kept component component_id n_words key segment "
    "own repeat copies links list a.b"
).split()


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate random sentences in a synthetic language, a few per line."""
    rng, (stop_words, syllables) = random.Random(seed), LANGUAGES[lang]
    text, starts_sentence = "", True
    for _ in range(num_words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(stop_words) if rng.random() < 0.3 else rare_word
        text += word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.1
        text += rng.choice([". ", ". ", ".\n"]) if starts_sentence else " "
    return text.rstrip()


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "12 + 34 = 46"),
    (6, "no break em\x1cfile\x85next ÄÖ İ 😀 日本語 \x00 <|endoftext|>"),
    (7, generate_text(1, 120)),
    (7, generate_text(1, 120)),
    (8, generate_text(2, 90)),
    (8, generate_text(3, 90)),
    (9, generate_text(1, 120).upper()),
    (10, "\t" + generate_text(1, 120).replace(" ", " \r\n ") + "  "),
    (11, "again " * 300),
    (12, "again " * 60 + "# $5 <b> a|b"),
    (None, generate_text(2, 90)),
    (None, generate_text(4, 70)),
    (None, None),
    (-(2**63), generate_text(5, 49)),
    (2**62, generate_text(5, 49)),
    (13, generate_text(6, 70_000)),
    (14, "x" * 150_000),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], lang: str | None = "ka"
) -> DataFrame:
    """Create a three-partition DataFrame of documents from ``(doc_id, text[, lang])`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    records = [dict(zip(schema.names, (*row, lang))) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list:
    """Return the minimum ID in each row's connected component, checking all pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if components[i] is not components[j] and has_edge(i, j):
            merged = components[i] | components[j]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def run_sql_on_documents(sql: str, docs: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return pa.table(connection.sql(sql))
