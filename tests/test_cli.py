"""End-to-end tests of CLI workflows on a synthetic event log."""

import pytest

from ebbwatch import cli
from ebbwatch.jobs.event_store import read_events
from ebbwatch.jobs.feature_store import read_features
from ebbwatch.operators.events import has_required_keys
from ebbwatch.plans.quality import cleaning_audit
from ebbwatch.sources.feature_tables import read_feature_table
from ebbwatch.sources.store import Store
from ebbwatch.streaming.ingest import read_ingested_events
from tests.datasets import make_edge_case_tables
from tests.helpers import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Create ``tmp_path/log`` and return a CLI runner that resolves arguments under ``tmp_path``."""
    (tmp_path / "log").mkdir()
    lines = [line for _, _, line in make_edge_case_tables()["log_lines"]]
    (tmp_path / "log" / "day.json").write_text("\n".join(lines))

    def run_command(command_line: str) -> None:
        command, *args = command_line.split()
        cli.main([command, *[str(tmp_path / arg) for arg in args]])

    return run_command


def test_end_to_end_pipeline_from_log_to_scores(spark, run, tmp_path, capsys):
    run("etl log levels pages songs features")
    run("reconcile levels pages songs features")
    run("charts levels pages songs charts")
    assert len(list((tmp_path / "charts").glob("*/*.csv"))) == 3

    for model_source in ("trained", "loaded"):
        run("train features forest logistic tree")
        assert capsys.readouterr().out.count(model_source) == 3

    run("publish forest logistic tree weights nodes")
    run("score log forest scores")
    users_df = read_feature_table(spark, str(tmp_path / "features")).rows.select(
        "user_id", "churn"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scores")).select(*users_df.columns), users_df
    )


def test_merge_is_idempotent_and_matches_batch_etl(spark, run, tmp_path):
    run("sample log sample")
    run("etl sample levels pages songs features")
    for _ in range(2):
        run("merge sample first-delivery stores")
    run("relabel stores")

    expected = read_feature_table(spark, str(tmp_path / "features")).wide()
    assert_same_rows(
        read_features(Store(spark, f"{tmp_path}/stores/features")).wide(), expected
    )
    stored_users_df = read_events(Store(spark, f"{tmp_path}/stores/events")).select(
        "user_id", "churn"
    )
    assert_same_rows(stored_users_df.distinct(), expected.select("user_id", "churn"))


def test_incremental_ingest_matches_batch_ingest(spark, run, tmp_path):
    run("ingest-log log all-rows set-aside")
    for _ in range(2):
        run("ingest-new log clean-rows also-set-aside checkpoint")

    batch_df = spark.read.parquet(str(tmp_path / "all-rows")).where(has_required_keys())
    assert_same_rows(
        read_ingested_events(spark, str(tmp_path / "clean-rows")).drop("event_date"),
        batch_df,
    )
    quarantine_a, quarantine_b = (
        spark.read.text(str(path)) for path in tmp_path.glob("*set-aside")
    )
    assert_same_rows(quarantine_a.select("value"), quarantine_b.select("value"))


def test_training_on_ingested_feature_files(run, tmp_path, capsys):
    lines = [
        line
        for name, _, line in make_edge_case_tables()["feature_lines"]
        if name == "a.csv"
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    run("ingest-features a.csv features rejected")
    run("train features forest logistic tree")
    assert capsys.readouterr().out.startswith("41 rows")


def test_runs_query_by_name_and_rejects_unknown_names(spark, small_dir, tmp_path):
    cli.main(["query", "cleaning_audit", small_dir, str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), cleaning_audit(spark, small_dir)
    )
    with pytest.raises(SystemExit, match="cleaning_audit"):
        cli.main(["query", "unheard_of", small_dir, str(tmp_path)])


def test_missing_path_arguments_print_usage(capsys):
    with pytest.raises(SystemExit):
        cli.main(["etl", "log"])
    assert "level_report" in capsys.readouterr().err
