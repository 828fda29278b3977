"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinelake import schemas
from kinelake.jobs.history import DerivedHistory, backfill_features
from kinelake.jobs.ingest import ingest, store_readings
from kinelake.jobs.recognize import recognize
from kinelake.jobs.serve import look_up, serve
from kinelake.jobs.startup import start_up
from kinelake.jobs.train import load_or_train, train
from kinelake.jobs.validate import validate
from kinelake.plans import (
    decoding,
    history,
    lookups,
    recognition,
    requests,
    store,
    streams,
    studies,
    training,
)
from kinelake.runtime import create_local_df, create_session_builder
from kinelake.settings import FOREST, CLASSIFIER_CONFIGS
from kinelake.sources.tables import read_source
from kinelake.storage.store import Store
from kinelake.streaming.ingest import (
    start_first_samples,
    start_ingest,
    start_retrain_trigger,
)
from kinelake.streaming.recognition import (
    start_error_tracking,
    start_recognition,
    start_replies,
)
from kinelake.streaming.runner import Intake
from kinelake.streaming.sessions import start_sessions

Command = Callable[[SparkSession, Namespace], None]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        decoding,
        requests,
        history,
        lookups,
        store,
        recognition,
        training,
        studies,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENTS = {
    "--input": {"required": True, "help": "where the requests are"},
    "--store": {"required": True, "help": "where the store is"},
    "--models": {"required": True, "help": "where the models are saved"},
    "--output": {"required": True, "help": "where the result goes"},
    "--quarantine": {"required": True, "help": "where unusable bodies go"},
    "--data": {
        "required": True,
        "help": "a folder of <table>.parquet files or folders",
    },
    "--save": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
    "--train-from": {"help": "a store to train the model from, if none can be loaded"},
    "--uploads": {"help": "a log of decoded uploads to take in"},
    "--namespace": {"help": "the name of the store in the catalog"},
    "--samples": {"help": "existing samples to take over"},
    "--features": {"help": "existing feature records to take over"},
    "--format": {
        "default": "parquet",
        "help": "the input's format; json is one body per file",
    },
    "--model": {
        "default": FOREST.name,
        "choices": [config.name for config in CLASSIFIER_CONFIGS],
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--max-files": {"type": int, "help": "the most files that one batch takes"},
    "imei": {"type": int, "nargs": "+"},
    "device": {"type": int, "metavar": "imei"},
    "table": {"choices": ["samples", "features"]},
    "query": {"choices": list(QUERIES), "metavar": "query"},
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    args.run(create_session_builder().getOrCreate(), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kinelake", description="Activity recognition on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.choices["query"].epilog = "queries:\n" + "\n".join(
        f"  {name}: {_summary(query)}" for name, query in QUERIES.items()
    )
    return parser


def _summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_register_command("start-up", "--store", "--namespace", "--samples", "--features")
def _start_up(spark: SparkSession, args: Namespace) -> None:
    """Create the store if it does not exist and print a summary of its contents."""
    data_store = start_up(
        spark,
        args.store,
        namespace=args.namespace,
        samples=(
            read_source(spark, args.samples, schemas.SAMPLES) if args.samples else None
        ),
        features=(
            read_source(spark, args.features, schemas.RECORDS)
            if args.features
            else None
        ),
    )
    data_store.summary().show()


@_register_command("validate", "--input", "--quarantine", "--output")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Write a validation report for a request log and quarantine invalid request bodies."""
    bodies = read_source(spark, args.input, schemas.REQUEST_BODIES)
    validate(bodies, args.quarantine).write.parquet(args.output)


@_register_command("ingest", "--input", "--store", "--models", "--format")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest labelled JSON uploads and retrain the models when due."""
    ingest(spark, args.input, args.store, args.models, source_format=args.format)


@_register_command(
    "recognize",
    "--input",
    "--models",
    "--output",
    "--format",
    "--model",
    "--train-from",
)
def _recognize(spark: SparkSession, args: Namespace) -> None:
    """Predict activities for JSON recognition requests."""
    recognize(
        spark,
        args.input,
        args.models,
        args.output,
        store_location=args.train_from,
        learner=next(
            config for config in CLASSIFIER_CONFIGS if config.name == args.model
        ),
        source_format=args.format,
    )


@_register_command("train", "--store", "--models")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train both models from scratch and overwrite the saved versions."""
    result = train(spark, args.store, args.models)
    saved_names = ", ".join(result.fit.models) or "nothing"
    print(
        f"{result.fit.n_examples} examples from the {result.source}; saved {saved_names}"
    )


@_register_command("load-or-train", "--store", "--models")
def _load_or_train(spark: SparkSession, args: Namespace) -> None:
    """Train only the models that are missing or unreadable."""
    for name, resolved_model in load_or_train(spark, args.store, args.models).items():
        print(f"{name}: {resolved_model.origin}")


@_register_command("backfill", "--store")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the feature table from the raw sample history."""
    print(f"{backfill_features(Store(spark, args.store)).count()} records inserted")


@_register_command("update-history", "--store", "--output", "--uploads")
def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Store any uploaded readings, then sync the session and window tables with the store."""
    data_store = Store(spark, args.store)
    if args.uploads:
        store_readings(data_store, read_source(spark, args.uploads, schemas.UPLOADS))
    DerivedHistory(data_store, args.output).catch_up()


@_register_command("look-up", "--store", "table", "device", "--save")
def _look_up(spark: SparkSession, args: Namespace) -> None:
    """Read one device's samples or feature records from the store."""
    _save_or_show(look_up(spark, args.store, args.table, args.device), args.save)


@_register_command("serve", "--input", "--store", "--output", "--uploads")
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Process lookup and deletion tickets against the store as of each ticket's arrival time."""
    serve(spark, args.input, args.store, args.output, upload_location=args.uploads)


@_register_command("delete-devices", "--store", "imei")
def _delete_devices(spark: SparkSession, args: Namespace) -> None:
    """Delete the raw samples of the given devices. Their feature records are retained."""
    devices = create_local_df(
        spark, [(imei,) for imei in args.imei], schemas.build_schema(imei=schemas.LONG)
    )
    Store(spark, args.store).samples.delete_devices(devices)


@_register_command("truncate", "--store", "table")
def _truncate(spark: SparkSession, args: Namespace) -> None:
    """Truncate a table in the store."""
    Store(spark, args.store).tables[args.table].truncate()


def _register_stream_command(
    name: str,
    start_query: Callable[..., StreamingQuery],
    *location_flags: str,
    can_train: bool = False,
) -> None:
    """Register a streaming job that takes a Spark session, locations and ``Intake``."""

    def run(spark: SparkSession, args: Namespace) -> None:
        locations = [getattr(args, flag.removeprefix("--")) for flag in location_flags]
        kwargs = {"store_location": args.train_from} if can_train else {}
        stream_options = Intake(args.every, args.max_files, args.format)
        start_query(spark, *locations, stream_options, **kwargs).awaitTermination()

    run.__doc__ = _summary(start_query)
    training_flags = ["--train-from"] if can_train else []
    _register_command(
        name, *location_flags, "--format", "--every", "--max-files", *training_flags
    )(run)


_RECOGNITION_ARGS = ("--input", "--models", "--output")
_register_stream_command(
    "stream-ingest", start_ingest, "--input", "--store", "--models"
)
_register_stream_command(
    "stream-recognize", start_replies, *_RECOGNITION_ARGS, can_train=True
)
_register_stream_command(
    "stream-labels", start_recognition, *_RECOGNITION_ARGS, can_train=True
)
_register_stream_command(
    "stream-errors", start_error_tracking, "--input", "--models", "--output"
)
_register_stream_command("stream-samples", start_first_samples, "--input", "--output")
_register_stream_command("stream-sessions", start_sessions, "--input", "--output")
_register_stream_command("stream-trigger", start_retrain_trigger, "--input", "--output")


@_register_command("query", "query", "--data", "--save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    _save_or_show(QUERIES[args.query](spark, args.data), args.save)


def _save_or_show(result: DataFrame, location: str | None) -> None:
    if location:
        result.write.parquet(location)
    else:
        result.show(truncate=False)
