"""Apply a corpus operator to a Parquet table and write the result to a new directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pagetide.llm.bpe import encode_documents
from pagetide.llm.chat_formatting import format_conversations
from pagetide.llm.embedding_dedup import find_near_duplicate_vectors
from pagetide.llm.embedding_recall import QUERY_STRIDE, measure_recall
from pagetide.llm.language_id import identify_languages, train_language_model
from pagetide.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from pagetide.llm.quality_classifier import score_documents, train_quality_classifier
from pagetide.llm.quality_rules import fit_references, filter_by_quality_rules
from pagetide.llm.sharding import SHARD_BYTES, shard_sizes, write_shards
from pagetide.llm.simhash import drop_near_duplicates
from pagetide.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from pagetide.llm.vocabulary import Vocabulary
from pagetide.session import create_session
from pagetide.workspace import temporary_tables

Arguments = argparse.Namespace

_TOKENIZER_OPTION = {
    "help": "byte-level BPE file; by default the one in the folder TOKENIZER_DIR"
}


def filter_quality(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return filter_by_quality_rules(docs, fit_references(docs))


def score_quality(docs: DataFrame, args: Arguments) -> DataFrame:
    """Train a quality classifier on labels, print its rules, and score every document."""
    model = train_quality_classifier(docs, docs.sparkSession.read.parquet(args.labels))
    print(*model.describe(), sep="\n")
    return score_documents(docs, model)


def identify_language(docs: DataFrame, args: Arguments) -> DataFrame:
    """Train on the documents with a language label and predict the language of every document."""
    return identify_languages(docs, train_language_model(docs))


def drop_near_copies(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id."""
    return remove_repeated_passages(docs, args.window)


def group_embeddings(embeddings: DataFrame, args: Arguments) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity."""
    return find_near_duplicate_vectors(embeddings)


def check_recall(embeddings: DataFrame, args: Arguments) -> DataFrame:
    """Measure by brute force which share of the true links group-embeddings found."""
    groups = embeddings.sparkSession.read.parquet(args.groups)
    return measure_recall(embeddings, groups, query_stride=args.query_stride)


def tokenize(docs: DataFrame, args: Arguments) -> DataFrame:
    """Encode every document as token ids."""
    return encode_documents(docs, Vocabulary.load(args.tokenizer))


def pack(docs: DataFrame, args: Arguments) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return assemble_sequences(
        pack_documents(docs, Vocabulary.load(args.tokenizer), args.capacity)
    )


def shard(docs: DataFrame, args: Arguments) -> None:
    """Write the documents as shards of bounded size, with a manifest."""
    written = write_shards(docs, args.output, args.shard_bytes)
    shard_sizes(written).write.json(f"{args.output}/_manifest")


def format_chats(turns: DataFrame, args: Arguments) -> DataFrame:
    """Format conversations, with the span and loss mask of every turn."""
    return format_conversations(turns)


_COMMANDS = {
    filter_quality: {},
    score_quality: {
        "labels": {"required": True, "help": "Parquet table of doc_id and quality"}
    },
    identify_language: {},
    drop_near_copies: {},
    cut_repeats: {"window": {"type": int, "default": WINDOW_WORDS, "help": "in words"}},
    group_embeddings: {},
    check_recall: {
        "groups": {"required": True, "help": "output of group-embeddings"},
        "query-stride": {
            "type": int,
            "default": QUERY_STRIDE,
            "help": "divisor of the query ids",
        },
    },
    tokenize: {"tokenizer": _TOKENIZER_OPTION},
    pack: {
        "tokenizer": _TOKENIZER_OPTION,
        "capacity": {"type": int, "default": SEQUENCE_TOKENS},
    },
    shard: {"shard-bytes": {"type": int, "default": SHARD_BYTES}},
    format_chats: {},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagetide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument("output", help="folder to write, which must not exist")
        for option, kwargs in options.items():
            subparser.add_argument(f"--{option}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    with temporary_tables():
        result = args.command(
            create_session("pagetide-llm").read.parquet(args.input), args
        )
        if result is not None:
            result.write.parquet(args.output)
