"""End-to-end CLI tests, from JSON input files to recognition responses."""

from __future__ import annotations

import pytest

from kinelake.cli import QUERIES, main
from kinelake.schemas import AXES, RECOGNITION_REQUESTS, SAMPLES, UPLOADS
from kinelake.sources.tables import get_table_path
from kinelake.storage.derived import SessionTable
from kinelake.streaming.ingest import firings_table, first_samples_table
from kinelake.streaming.recognition import daily_errors_table, labels_table
from tests.builders import (
    to_json_body,
    as_request,
    write_parquet_atomically,
    make_df,
    readings,
    to_sorted_tuples,
    make_upload,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a command, expanding ``~`` to ``tmp_path``, and returns its stdout."""

    def run_command(command_line):
        main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


def write_json_request(directory, name, payload):
    directory.mkdir(exist_ok=True)
    (directory / f"{name}.json").write_text(to_json_body(payload))


@pytest.mark.parametrize("mode", ["", "stream-"])
def test_ingest_trains_model_used_for_recognition(spark, tmp_path, run, mode):
    axis_values = [0.0, 5.0, -5.0]

    def make_constant_readings(label, start, stop, **fields):
        return readings(
            range(start, stop, 400), **dict.fromkeys(AXES, axis_values[label]), **fields
        )

    for label in range(3):
        write_json_request(
            tmp_path / "uploads",
            label,
            make_constant_readings(label, 0, 200_000, imei=label, activity=label),
        )
    write_json_request(
        tmp_path / "requests",
        "turning over",
        make_constant_readings(2, 0, 5000) + make_constant_readings(1, 5000, 10_000),
    )

    run(
        f"{mode}ingest --format json --input ~/uploads --store ~/store --models ~/models"
    )
    run(
        f"{mode}recognize --format json --input ~/requests --models ~/models --output ~/replies"
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "replies")), "activities"
    ) == [([2, 1],)]


@pytest.mark.parametrize(
    ("command", "result"),
    [
        ("stream-samples", first_samples_table),
        ("stream-sessions", SessionTable),
        ("stream-trigger", firings_table),
        ("stream-labels --models {models}", labels_table),
        ("stream-errors --models {models}", daily_errors_table),
    ],
)
def test_json_and_parquet_inputs_produce_same_rows(
    spark, tmp_path, odd_dir, run, command, result
):
    payload = readings(range(0, 520_000, 2600))
    write_json_request(tmp_path / "json", "one", payload)
    schema = RECOGNITION_REQUESTS if result is labels_table else UPLOADS
    write_parquet_atomically(
        tmp_path / "parquet", [as_request(make_upload(1, payload))], schema
    )

    def run_and_collect(input_format):
        job = command.format(models=get_table_path(odd_dir, "model_nodes"))
        run(
            f"{job} --format {input_format} --input ~/{input_format} --output ~/from_{input_format}"
        )
        output_df = result(spark, str(tmp_path / f"from_{input_format}")).read()
        return to_sorted_tuples(
            output_df.drop("upload_id", "request_id", "received_at", "received_date")
        )

    assert run_and_collect("json") == run_and_collect("parquet") != []


@pytest.mark.parametrize("mode", ["", "stream-"])
def test_recognize_trains_missing_model_and_lookup_returns_device_rows(
    spark, tmp_path, run, mode
):
    payload = readings(range(0, 10_000, 400), imei=7, activity=2)
    write_json_request(tmp_path / "in", "short", payload)
    run("ingest --format json --input ~/in --store ~/store --models ~/models")
    assert not (tmp_path / "models").exists()

    for output in ("first", "second"):
        job = f"{mode}recognize --format json --input ~/in --models ~/models --train-from ~/store"
        run(f"{job} --output ~/{output}")
        assert to_sorted_tuples(
            spark.read.parquet(str(tmp_path / output)), "activities"
        ) == [([2, 2],)]
    assert len(list((tmp_path / "models/forest").iterdir())) == 1

    for table in ("samples", "features"):
        run(f"look-up --store ~/store {table} 7 --save ~/{table}")
    samples_df = spark.read.parquet(str(tmp_path / "samples"))
    assert to_sorted_tuples(samples_df) == to_sorted_tuples(
        make_df(spark, payload, SAMPLES)
    )
    assert spark.read.parquet(str(tmp_path / "features")).count() == 2


def test_store_maintenance_commands(spark, tmp_path, odd_dir, run):
    samples_path, uploads_path = (
        get_table_path(odd_dir, name) for name in ("stored_samples", "uploads")
    )
    assert "is_empty" in run(
        f"start-up --store ~/store --namespace upkeep --samples {samples_path}"
    )

    run(f"update-history --uploads {uploads_path} --store ~/store --output ~/derived")
    sessions_df = SessionTable(spark, str(tmp_path / "derived/sessions")).read()
    assert (
        sum(row.n_samples for row in sessions_df.collect())
        == spark.table("upkeep.samples").count()
    )

    report = run("backfill --store ~/store")
    assert report == f"{spark.table('upkeep.features').count()} records inserted\n"
    assert "from the features; saved forest, tree" in run(
        "train --store ~/store --models ~/models"
    )
    assert "forest: loaded" in run("load-or-train --store ~/store --models ~/models")

    run("delete-devices --store ~/store 1 2")
    assert spark.table("upkeep.samples").filter("imei IN (1, 2)").isEmpty()
    run("truncate --store ~/store features")
    assert (
        spark.table("upkeep.features").isEmpty()
        and not spark.table("upkeep.samples").isEmpty()
    )


def test_validation_query_and_job_produce_same_report(spark, tmp_path, small_dir, run):
    bodies_path = get_table_path(small_dir, "request_bodies")
    run(f"validate --input {bodies_path} --quarantine ~/quarantine --output ~/by_job")
    run(f"query validate_request_bodies --data {small_dir} --save ~/by_query")
    job_df, query_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("by_job", "by_query")
    )
    assert to_sorted_tuples(job_df) == to_sorted_tuples(query_df) != []


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in QUERIES)
