"""Train, score, report and monitor card-fraud models on Spark."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from riskloom.errors import RiskloomError
from riskloom.models.boosting import PRESETS, Preset
from riskloom.models.explanations import SAMPLE_SIZE
from riskloom.operators.splits import TRAIN_SHARE
from riskloom.plans import preparation, promotion, reporting, scoring, training
from riskloom.plans.ingestion import load_csv_folder
from riskloom.plans.merging import TrainingTable
from riskloom.queries.catalog import all_queries
from riskloom.session import get_session
from riskloom.sources.tables import read_parquet, replace_table
from riskloom.streaming.arrivals import Pace
from riskloom.streaming.decisions import start_decision_upserts
from riskloom.streaming.deduplication import start_deduplication
from riskloom.streaming.monitoring import start_daily_totals, start_weekly_confusion
from riskloom.streaming.rescoring import start_rescoring
from riskloom.streaming.scoring import start_file_scoring


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV files into one typed table."""
    print(
        f"Loaded {load_csv_folder(spark, args.input, args.output, args.multiline).count()} transactions"
    )


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a history table into train and test tables with features."""
    history = read_parquet(spark, args.input)
    preparation.write_training_tables(history, args.output, args.train_share).groupBy(
        "split"
    ).count().show()


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, calibrate and save a model, and report on it."""
    preset = _resolve_preset(args)
    if args.format == "csv":
        settings = args.train_share, args.sample_size, args.own_columns, args.multiline
        run = training.train_from_csv_folder(
            spark, args.input, args.model, args.output, preset, *settings
        )
    else:
        data = preparation.build_training_data(
            read_parquet(spark, args.input), args.train_share
        )
        run = training.run_training(
            data, args.model, args.output, preset, args.sample_size
        )
    run.summary.show(vertical=True, truncate=False)


def promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on a history and its labelled uploads; replace the saved model if the new one is better."""
    merged = TrainingTable(spark, f"{args.output}/training_table")
    merged.add_history(read_parquet(spark, args.input))
    merged.add_uploads(read_parquet(spark, args.upload_rows))
    promotion.retrain(merged.read(), args.model, args.output, _resolve_preset(args))
    read_parquet(spark, f"{args.output}/decision").show(vertical=True)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score CSV files, or a table of uploaded rows, with a saved model."""
    if args.format == "csv":
        settings = args.calibrated, args.threshold, args.own_columns, args.multiline
        scored = scoring.score_csv_folder(
            spark, args.input, args.model, args.output, *settings
        )
    else:
        rows = read_parquet(spark, args.input)
        scored = scoring.score_table(
            rows, _load_model(spark, args), f"{args.output}/scores", args.threshold
        )
    scored.groupBy("fraud_label").count().show()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the decision report for a table of transactions and their delivered probabilities."""
    rows = read_parquet(spark, args.input)
    deliveries = read_parquet(spark, args.deliveries)
    reporting.write_report_from_deliveries(rows, deliveries, f"{args.output}/report")


def watch_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score CSV files as they arrive, with a results file and dashboard figures for each."""
    settings = (
        _load_model(spark, args),
        _build_trigger_config(args),
        args.threshold,
        args.own_columns,
    )
    start_file_scoring(
        spark, args.input, args.output, *settings, reports=True
    ).awaitTermination()


def watch_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the scores of uploads right as their rows arrive in pieces."""
    start_rescoring(
        spark,
        args.input,
        args.output,
        _load_model(spark, args),
        _build_trigger_config(args),
    ).awaitTermination()


def watch_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append arriving history rows to a table without repeats."""
    start_deduplication(
        spark, args.input, args.output, _build_trigger_config(args)
    ).awaitTermination()


def watch_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one decision per transaction as probabilities arrive."""
    start_decision_upserts(
        spark, args.input, args.output, _build_trigger_config(args)
    ).awaitTermination()


def watch_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep daily risk totals as uploaded rows arrive."""
    model = _load_model(spark, args)
    pace = _build_trigger_config(args)
    start_daily_totals(
        spark, args.input, args.output, args.uploads, model, pace
    ).awaitTermination()


def watch_labels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the weekly confusion matrix as labelled scores arrive."""
    start_weekly_confusion(
        spark, args.input, args.output, _build_trigger_config(args)
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result = replace_table(result, f"{args.output}/{args.name}")
    result.show()


def _load_model(spark: SparkSession, args: argparse.Namespace) -> scoring.Model:
    return scoring.load_deployed_model(spark, args.model, args.calibrated)


def _resolve_preset(args: argparse.Namespace) -> Preset:
    preset = PRESETS[args.preset]
    return preset if args.trees is None else replace(preset, trees=args.trees)


def _build_trigger_config(args: argparse.Namespace) -> Pace:
    return Pace(args.every, args.max_files)


def _parser() -> argparse.ArgumentParser:
    folders = argparse.ArgumentParser(add_help=False)
    folders.add_argument("input", help="file or folder to read")
    folders.add_argument("output", help="folder in which to write the job's tables")
    formats = argparse.ArgumentParser(add_help=False)
    formats.add_argument(
        "--format", choices=("csv", "parquet"), default="csv", help="of the input"
    )
    model = argparse.ArgumentParser(add_help=False)
    model.add_argument("--model", required=True, help="model folder")
    scorer = argparse.ArgumentParser(add_help=False, parents=[model])
    scorer.add_argument(
        "--calibrated", action="store_true", help="use the calibrated ensemble"
    )
    records = argparse.ArgumentParser(add_help=False)
    records.add_argument(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    columns = argparse.ArgumentParser(add_help=False)
    columns.add_argument(
        "--own-columns",
        action="store_true",
        help="the measures are the training header's",
    )
    cut = argparse.ArgumentParser(add_help=False)
    cut.add_argument(
        "--threshold",
        type=float,
        help="probability from which a row is a fraud; default: the model's",
    )
    split = argparse.ArgumentParser(add_help=False)
    split.add_argument(
        "--train-share",
        type=float,
        default=TRAIN_SHARE,
        help="earliest share of rows to train on",
    )
    learner = argparse.ArgumentParser(add_help=False, parents=[model])
    learner.add_argument("--preset", choices=PRESETS, default="main")
    learner.add_argument(
        "--trees", type=int, help="number of trees; default: the preset's"
    )
    pace = argparse.ArgumentParser(add_help=False)
    pace.add_argument(
        "--every", help="keep running, e.g. '1 minute'; default: catch up and stop"
    )
    pace.add_argument("--max-files", type=int, help="most files to take per batch")

    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"),
            parents=parents,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=run)
        return command

    add(load, folders, records)
    add(prepare, folders, split)
    trainer = add(train, folders, formats, learner, split, columns, records)
    trainer.add_argument(
        "--sample-size", type=int, default=SAMPLE_SIZE, help="test rows to explain"
    )
    add(promote, folders, learner).add_argument(
        "--upload-rows", required=True, help="table of uploaded rows"
    )
    add(score, folders, formats, scorer, cut, columns, records)
    add(report, folders).add_argument(
        "--deliveries", required=True, help="table of probabilities"
    )
    add(watch_files, folders, scorer, cut, columns, pace)
    add(watch_rows, folders, scorer, pace)
    add(watch_history, folders, pace)
    add(watch_deliveries, folders, pace)
    totals = add(watch_uploads, folders, scorer, pace)
    totals.add_argument(
        "--uploads", required=True, help="table with each upload's arrival time"
    )
    add(watch_labels, folders, pace)
    named = add(query)
    named.add_argument("name", choices=all_queries(), metavar="name")
    named.add_argument("data", help="folder with the tables, each as <name>.parquet")
    named.add_argument("--output", help="folder in which to write the result")
    named.epilog = "queries:\n" + "\n".join(
        f"  {name:<30}{run.__doc__.splitlines()[0]}"
        for name, run in all_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except RiskloomError as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    return 0
