"""Test that every CLI command writes its operator's actual output, even for malformed text."""

import pytest

from pagetide.llm.cli import main
from tests.llm.corpora import documents, generate_text


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Return the path of a table usable as documents, labels, embeddings, groups and turns."""
    # Simulate corrupt input by appending invalid UTF-8 bytes to one document.
    corrupt_text_expr = (
        "if(doc_id = 0, concat(text, cast(X'20FFC3' AS string)), text) AS text"
    )
    df = documents(
        spark, [(doc_id, generate_text(doc_id, 100)) for doc_id in range(12)]
    ).selectExpr(
        *("doc_id", corrupt_text_expr, "lang", "doc_id % 2 AS quality"),
        *(
            "doc_id AS vec_id",
            "array(cos(doc_id), sin(doc_id)) AS embedding",
            "0L AS n_links",
        ),
        *("doc_id div 2 AS conv_id", "doc_id % 2 AS turn", "'assistant' AS role"),
    )
    path = str(tmp_path_factory.mktemp("corpus") / "rows")
    df.write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("command", "column", "count"),
    [
        ("filter-quality", "text", 12),
        ("score-quality --labels {table}", "score", 12),
        ("identify-language", "lang_pred", 12),
        ("drop-near-copies", "text", 12),
        ("cut-repeats --window 2", "text", 12),
        ("group-embeddings", "component_id", 12),
        ("check-recall --groups {table} --query-stride 2", "recall", 1),
        ("tokenize", "ids", 12),
        ("pack --capacity 100000", "ids", 1),
        ("shard --shard-bytes 2000", "shard", 12),
        ("format-chats", "turns", 6),
    ],
)
def test_command_writes_its_output(spark, table, tmp_path, command, column, count):
    main([*command.format(table=table).split(), table, f"{tmp_path}/output"])
    assert (
        spark.read.parquet(f"{tmp_path}/output").dropna(subset=column).count() == count
    )
