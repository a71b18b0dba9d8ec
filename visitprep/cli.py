"""Command-line interface. Run ``python -m visitprep <command> --help`` for details on each job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from visitprep.jobs import (
    embedding,
    features,
    full_run,
    intake,
    loading,
    model_matrix,
    prediction,
    reports,
    splitting,
)
from visitprep.queries.catalog import named_queries
from visitprep.runtime.session import build_session
from visitprep.schema import HEADERS
from visitprep.sources import versions
from visitprep.streaming import ingest, lookups, monitors
from visitprep.streaming.arrivals import stream_feed
from visitprep.streaming.features import apply_features


def follow_features(
    spark: SparkSession, feed: str, state: str, output: str, interval: str | None = None
) -> None:
    """Transform incoming messages into features using the saved fitted state."""
    apply_features(stream_feed(spark, feed), state, output, interval).awaitTermination()


def follow_profiles(
    spark: SparkSession,
    source: str,
    feed: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Initialize the patient lookup table from the records, then upsert feed messages into it."""
    records_df = loading.open_records(spark, source)
    lookups.start_profile_upserts(
        stream_feed(spark, feed), records_df, output, interval
    ).awaitTermination()


def follow_distinct(
    spark: SparkSession, feed: str, output: str, interval: str | None = None
) -> None:
    """Deduplicate the feed into a table of distinct records."""
    lookups.follow_distinct_records(
        stream_feed(spark, feed), output, interval
    ).awaitTermination()


def follow_missing(
    spark: SparkSession, feed: str, output: str, interval: str | None = None
) -> None:
    """Incrementally update the missing-value rate per column and day."""
    monitors.watch_missing_values(
        stream_feed(spark, feed), output, interval
    ).awaitTermination()


def follow_labels(
    spark: SparkSession, feed: str, output: str, interval: str | None = None
) -> None:
    """Incrementally update the patient count per allergy, condition and diagnosis."""
    monitors.watch_label_prevalence(
        stream_feed(spark, feed), output, interval
    ).awaitTermination()


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query, and show its first rows or write the full result as Parquet."""
    result_df = named_queries()[name](spark, data_dir)
    if output is None:
        result_df.show(truncate=40)
        return
    with versions.publish(spark, output) as version:
        result_df.write.parquet(version / name)


def show_versions(spark: SparkSession, output: str) -> None:
    """Print the current and superseded versions of an output or state directory."""
    print("current", versions.get_current_version(spark, output).path)
    for path in versions.list_superseded_versions(spark, output):
        print("superseded", path)


# CLI arguments are derived from each function's signature: required parameters are positional, the rest are options.
COMMANDS: dict[str, Callable] = {
    "audit-workbooks": loading.audit_workbooks,
    "load-workbooks": loading.load_workbooks,
    "load-csv": loading.load_csv_exports,
    "validate": loading.validate_records,
    "merge-feed": loading.merge_feed,
    "export-csv": loading.export_csv,
    "explore": reports.explore,
    "split": splitting.split_workbooks,
    "clean": features.clean_records,
    "features": features.build_features,
    "model-matrix": model_matrix.build_model_matrix,
    "apply": features.apply_saved_state,
    "run": full_run.run_all,
    "embed": embedding.embed_texts,
    "predict": prediction.predict_sessions,
    "intake": intake.take_in_workbooks,
    "follow-workbooks": ingest.follow_workbooks,
    "follow-features": follow_features,
    "follow-profiles": follow_profiles,
    "follow-distinct": follow_distinct,
    "follow-missing": follow_missing,
    "follow-labels": follow_labels,
    "query": run_query,
    "versions": show_versions,
}

ARGUMENTS = {
    "source": {
        "help": "records, as Parquet or a job's output; deliveries, as a folder or a *.parquet table"
    },
    "feed": {"help": "Parquet feed messages"},
    "batch": {"help": "Parquet records or feed messages"},
    "table": {"help": "folder of the stored table"},
    "output": {"help": "output folder"},
    "state": {"help": "folder of what training learned"},
    "encoder": {
        "help": "Parquet table of word and embedding, or model.onnx and tokenizer.json in a folder or table"
    },
    "data_dir": {"help": "folder of <table>.parquet"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "test_share": {
        "type": float,
        "help": "share of the patients in test (default: %(default)s)",
    },
    "seed": {"type": int, "help": "seed of the split (default: %(default)s)"},
    "headers": {
        "choices": list(HEADERS),
        "help": "language of the column names (default: %(default)s)",
    },
    "stop_after_split": {"action": "store_true", "help": "run the first stage only"},
    "interval": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="visitprep", description="Profile, repair and encode treatment records."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option, default=parameter.default, **ARGUMENTS[parameter.name]
                )
            if parameter.name == "encoder":
                subparser.add_argument(
                    "--dimensions", type=int, help="length of the encoder's vectors"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("visitprep").setLevel(logging.INFO)
    spark = build_session(
        args.pop("master"), dict(setting.split("=", 1) for setting in args.pop("conf"))
    )
    if "encoder" in args:
        args["encoder"] = embedding.load_encoder(
            spark, args["encoder"], args.pop("dimensions")
        )
    COMMANDS[args.pop("command")](spark, **args)
