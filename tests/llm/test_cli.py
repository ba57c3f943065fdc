"""Tests that each CLI command writes its operator's output."""

import pytest

from fundtide.llm.cli import main
from fundtide.sources.tables import create_small_dataframe

COMMANDS = {
    "grade --ratings {input} --min-grade 1": "tail_probability",
    "lines --min-documents 2": "n_dropped",
    "dedup": "text",
    "redact": "secrets",
    "encode": "ids",
    "pack --lengths 4 8": "input_ids",
    "tokens": "n_tokens",
    "chat --train-on-end": "loss_mask",
    "search --queries {input} --k 1": "score",
    "twins": "n_links",
}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_output(spark, tmp_path, command):
    # Two synthetic rows that serve as documents, ratings, turns and embeddings.
    rows = [(n, "some text", n, 1, n, "user", n, [1.0, 9.0 * n], 0) for n in range(2)]
    schema = (
        "doc_id long, text string, grade int, conv_id long, turn int, role string, "
    )
    schema += "vec_id long, embedding array<float>, label int"
    create_small_dataframe(spark, rows, schema).write.parquet(f"{tmp_path}/in")
    subcommand, *options = command.format(input=f"{tmp_path}/in").split()
    main([subcommand, f"{tmp_path}/in", f"{tmp_path}/out", *options])
    output_df = spark.read.parquet(
        f"{tmp_path}/out/manifest" if subcommand == "tokens" else f"{tmp_path}/out"
    )
    assert output_df.first()[COMMANDS[command]] is not None
