import csv
import random
import shutil

import pytest

from riskloom.cli import main
from riskloom.models.store import load_model, save_model, load_stored_model

CUSTOM_COLUMNS = ["Time", "V10", "V12", "V14", "V17", "Amount", "Card Age"]


def run(*args):
    return main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "command, reads, writes",
    [
        ("prepare", "card_transactions", "rows/split=train"),
        ("score --format parquet --model {model}", "upload_rows", "scores"),
        ("report --deliveries {data}/outside_scores.parquet", "upload_rows", "report"),
        ("watch-history", "card_transactions", "transactions"),
        ("watch-deliveries --max-files 1", "outside_scores", "decisions"),
        (
            "watch-uploads --model {model} --uploads {data}/uploads.parquet",
            "upload_rows",
            "daily_totals",
        ),
        ("watch-rows --model {model}", "upload_rows", "scores"),
        (
            "promote --model {model} --trees 2 --upload-rows {data}/upload_rows.parquet",
            "card_transactions",
            "decision",
        ),
        ("watch-labels", "labelled_scores", "weekly_confusion"),
    ],
)
def test_table_commands_write_output(
    spark, small_data_dir, tmp_path, command, reads, writes
):
    input_dir, output_dir, model_dir = (
        tmp_path / name for name in ("in", "out", "model")
    )
    input_dir.mkdir()
    shutil.copy(f"{small_data_dir}/{reads}.parquet", input_dir)
    if "--model" in command:
        save_model(spark, load_stored_model(spark, small_data_dir), str(model_dir))
    args = [arg.format(model=model_dir, data=small_data_dir) for arg in command.split()]
    assert main([*args, str(input_dir), str(output_dir)]) == 0
    assert any((output_dir / writes).rglob("part-*"))


def test_query_command_writes_parquet_output(spark, small_data_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "confusion_by_threshold",
                small_data_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "confusion_by_threshold")).count() == 101


def test_expected_failure_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert (
        main(["score", str(tmp_path), str(tmp_path / "out"), "--model", str(tmp_path)])
        == 1
    )
    assert "no completely saved model" in capsys.readouterr().err
