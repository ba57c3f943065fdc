"""End-to-end tests for the corpus pipeline. The low-quality texts, duplicates and password are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundtide.llm.queries import BYTE_VOCABULARY
from fundtide.sources.tables import create_small_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm import making

RNG = random.Random(13)
FOOTER = "This footer stands at the end of more than five documents."
CLEAN_TEXTS = {
    doc_id: " ".join(making.generate_words(RNG, 120)) for doc_id in range(60)
} | {60: making.generate_text(20_000)}
LOW_QUALITY_TEXTS = {
    doc_id: " ".join(f"{word}$$$" for word in making.generate_words(RNG, 120))
    for doc_id in range(100, 130)
}
TEXTS_BEFORE_FOOTER = {
    doc_id: " ".join(making.generate_words(RNG, 120)) for doc_id in range(200, 206)
}
TEXTS = {
    **CLEAN_TEXTS,
    **LOW_QUALITY_TEXTS,
    **{doc_id: f"{text}\n{FOOTER}" for doc_id, text in TEXTS_BEFORE_FOOTER.items()},
    300: CLEAN_TEXTS[1],
    301: f"{CLEAN_TEXTS[2]} more",
    400: f"{CLEAN_TEXTS[3][:300]} password=made_up_for_the_test",
}
EXPECTED_TEXTS = (
    CLEAN_TEXTS
    | TEXTS_BEFORE_FOOTER
    | {205: TEXTS[205], 400: f"{CLEAN_TEXTS[3][:300]} password=[SECRET]"}
)


def write_input_tables(
    spark, folder: Path, rows: list[tuple], labels: list[tuple]
) -> str:
    documents_df = making.create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    documents_df.withColumns(
        {"secrets": F.lit(1), "n_dropped": F.lit(2)}
    ).write.parquet(f"{folder}/documents.parquet")
    create_small_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS), 0)
        for doc_id in (*CLEAN_TEXTS, *LOW_QUALITY_TEXTS)
        if doc_id % 3
    ]
    input_dir = write_input_tables(spark, tmp_path, list(TEXTS.items()), labels)
    output_dir = tmp_path / "stages"

    def interrupt_stage(*_):
        raise InterruptedError("stopped for the test")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], interrupt_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    sequences_df = corpus_pipeline.run(spark, input_dir, str(output_dir))

    documents_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(str(path)) for path in sorted(output_dir.iterdir())[:-1]
    ]
    assert [stage_df.dtypes for stage_df in stage_dfs] == [documents_df.dtypes] * 4
    actual = collect_sorted_rows(
        stage_dfs[-1].select(
            "doc_id", "text", "n_chars", "secrets", "n_dropped", "kept", "row"
        )
    )
    assert actual == [
        (doc_id, text, len(text), 1, 2, "extra", "extra")
        for doc_id, text in sorted(EXPECTED_TEXTS.items())
    ]

    pieces_df = sequences_df.select(F.inline(F.arrays_zip("doc_ids", "piece_lengths")))
    lengths = (
        len(token_ids) + 1
        for token_ids in making.get_reference_token_ids(
            BYTE_VOCABULARY, list(EXPECTED_TEXTS.values())
        )
    )
    assert dict(pieces_df.groupBy("doc_ids").sum("piece_lengths").collect()) == dict(
        zip(EXPECTED_TEXTS, lengths, strict=True)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [*enumerate(making.EDGE_CASE_TEXTS), (4, "one"), (None, "no id"), (None, None)],
    ],
)
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    sequences = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, rows, [(None, None, None)])
    ).collect()
    packed_doc_ids = [doc_id for sequence in sequences for doc_id in sequence.doc_ids]
    assert sorted(packed_doc_ids, key=str) == sorted(
        (doc_id for doc_id, _ in rows), key=str
    )
