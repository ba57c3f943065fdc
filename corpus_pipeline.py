"""Process raw documents into packed training sequences.

    python corpus_pipeline.py DATA OUTPUT

``DATA`` contains ``documents.parquet`` and ``labels.parquet``. Each stage writes a Parquet checkpoint that
the next stage reads, so an interrupted run resumes from its first incomplete stage.
"""

import argparse
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.llm.line_dedup import drop_repeated_lines
from fundtide.llm.minhash import MinHash
from fundtide.llm.packing import pack_documents
from fundtide.llm.queries import (
    BYTE_VOCABULARY,
    CLEAN,
    END_OF_TEXT,
    RANK_FILE,
    quality_model,
)
from fundtide.llm.secret_scan import SecretScanner
from fundtide.llm.tokenizing import Vocabulary
from fundtide.sources import files
from fundtide.sources.scratch import scratch_path, scratch_scope
from fundtide.sources.tables import read_table


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as junk or toxic by the model trained on the labels in ``sf_dir``."""
    return quality_model(spark, sf_dir).select(docs, CLEAN)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping them only in the last document."""
    return _apply_text_updates(
        drop_repeated_lines(_wrap_documents(docs)), F.col("n_dropped") > 0
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return MinHash().deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and other random-looking strings with a placeholder."""
    return _apply_text_updates(
        SecretScanner.load(RANK_FILE).redact(_wrap_documents(docs)),
        F.size("secrets") > 0,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 512 to 8,192 token IDs."""
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    return pack_documents(docs, vocabulary, vocabulary.id_of(END_OF_TEXT))


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    Stages are checkpointed under ``output``, and completed stages are skipped. Without ``output``, checkpoints
    last only for the lifetime of the application. See each operator for how it handles malformed rows. All
    stages except the last preserve their input columns, regardless of name. Empty input yields no sequences.
    """
    output_dir = output or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        # Each attempt writes to a unique directory, so nothing is overwritten.
        prefix = f"{stage_number}_{name}-"
        attempts = (
            files.child(output_dir, entry)
            for entry in files.list_names(spark, output_dir)
            if entry.startswith(prefix)
        )
        path = next(
            (
                attempt
                for attempt in attempts
                if files.exists(spark, files.child(attempt, "_SUCCESS"))
            ),
            None,
        )
        if path is None:
            path = files.child(output_dir, prefix + uuid.uuid4().hex[:8])
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator's input columns and nest the original row in a struct to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _apply_text_updates(results: DataFrame, changed: Column) -> DataFrame:
    """Unwrap the rows with their updated text, recomputing ``n_chars`` (if present) for changed rows."""
    updated_df = results.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    )
    if "n_chars" in (row_schema := results.schema["row"].dataType).names:
        length = F.when(
            changed, F.length("text").cast(row_schema["n_chars"].dataType)
        ).otherwise(F.col("row.n_chars"))
        updated_df = updated_df.withColumn(
            "row", F.col("row").withField("n_chars", length)
        )
    return updated_df.select("row.*")


def main() -> None:
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    sequences = run(spark, args.data, args.output)
    totals = F.count("*").alias("sequences"), F.sum("n_tokens").alias("tokens")
    sequences.groupBy("capacity").agg(*totals).orderBy("capacity").show()


if __name__ == "__main__":
    main()
