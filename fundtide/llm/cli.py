"""Command line: apply one corpus operator to a Parquet table and store its full output in a new folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundtide.llm import bpe
from fundtide.llm.chat import ChatFormat
from fundtide.llm.line_dedup import drop_repeated_lines
from fundtide.llm.minhash import MinHash
from fundtide.llm.neighbours import NeighbourIndex
from fundtide.llm.packing import SEQUENCE_LENGTHS, pack_documents
from fundtide.llm.projections import SortedProjections
from fundtide.llm.quality import QualityModel
from fundtide.llm.queries import BYTE_VOCABULARY, END_OF_TEXT, RANK_FILE
from fundtide.llm.secret_scan import SecretScanner
from fundtide.llm.token_files import write_token_files
from fundtide.llm.tokenizing import Vocabulary

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one."""
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("fundtide-llm")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if (result := args.command(spark.read.parquet(args.input), args)) is not None:
        result.write.parquet(args.output)


def _grade(documents: DataFrame, args: Arguments) -> DataFrame:
    """Fit the quality model to ratings, and grade every document with it."""
    model = QualityModel.fit(
        documents, documents.sparkSession.read.parquet(args.ratings)
    )
    return model.score(documents, args.min_grade)


def _lines(documents: DataFrame, args: Arguments) -> DataFrame:
    """Remove the long lines that many documents share."""
    return drop_repeated_lines(documents, args.min_chars, args.min_documents)


def _dedup(documents: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return MinHash(args.shingle_words, args.threshold).deduplicate(documents)


def _redact(documents: DataFrame, args: Arguments) -> DataFrame:
    """Replace secrets by a placeholder."""
    return SecretScanner.load(args.ranks).redact(documents)


def _encode(documents: DataFrame, args: Arguments) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode(documents, Vocabulary.load(args.vocabulary))


def _pack(documents: DataFrame, args: Arguments) -> DataFrame:
    """Pack documents into training sequences."""
    vocabulary = Vocabulary.load(args.vocabulary)
    return pack_documents(
        documents, vocabulary, vocabulary.id_of(args.end), args.lengths
    )


def _tokens(documents: DataFrame, args: Arguments) -> None:
    """Write documents as Huffman-coded token files."""
    vocabulary = Vocabulary.load(args.vocabulary)
    write_token_files(documents, args.output, vocabulary, vocabulary.id_of(args.end))


def _chat(turns: DataFrame, args: Arguments) -> DataFrame:
    """Turn conversations into token ids with a loss mask."""
    return ChatFormat(
        Vocabulary.load(args.vocabulary), train_on_end=args.train_on_end
    ).apply(turns)


def _search(vectors: DataFrame, args: Arguments) -> DataFrame:
    """Find the nearest embeddings for each of a table of queries."""
    return NeighbourIndex.build(vectors).search(
        vectors.sparkSession.read.parquet(args.queries), args.k
    )


def _twins(vectors: DataFrame, args: Arguments) -> DataFrame:
    """Group the near-duplicate embeddings of each label."""
    return SortedProjections(args.threshold).components(vectors)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundtide.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, **defaults) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        sub.add_argument("input", help="Parquet table")
        sub.add_argument("output", help="new folder")
        for name, value in defaults.items():
            sub.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(value),
                default=value,
                help=f"default: {value}",
            )
        return sub

    grade = add(_grade)
    grade.add_argument(
        "--ratings", required=True, help="Parquet table of doc_id and grade"
    )
    grade.add_argument(
        "--min-grade", type=float, required=True, help="the lowest grade to keep"
    )
    add(_lines, min_chars=40, min_documents=5)
    add(_dedup, shingle_words=MinHash.shingle_words, threshold=MinHash.threshold)
    add(_redact, ranks=RANK_FILE)
    add(_encode, vocabulary=BYTE_VOCABULARY)
    pack = add(_pack, vocabulary=BYTE_VOCABULARY, end=END_OF_TEXT)
    pack.add_argument(
        "--lengths",
        type=int,
        nargs="+",
        default=SEQUENCE_LENGTHS,
        help="default: %(default)s",
    )
    add(_tokens, vocabulary=BYTE_VOCABULARY, end=END_OF_TEXT)
    add(_chat, vocabulary=BYTE_VOCABULARY).add_argument(
        "--train-on-end", action="store_true"
    )
    add(_search, k=20).add_argument(
        "--queries", required=True, help="Parquet table of vec_id and embedding"
    )
    add(_twins, threshold=SortedProjections.threshold)
    return parser
