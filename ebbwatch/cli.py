"""Command-line interface: ``python -m ebbwatch <command> <paths>``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbwatch.filesystem import require_disjoint_paths
from ebbwatch.jobs import (
    charts,
    etl,
    event_store,
    feature_store,
    ingest,
    report_store,
    scoring,
    training,
)
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.operators.events import clean_events
from ebbwatch.plans.catalogue import all_queries
from ebbwatch.runtime import store_table, temporary_table
from ebbwatch.session import build_session
from ebbwatch.sources.csv_files import write_csv
from ebbwatch.sources.json_log import read_log
from ebbwatch.sources.store import Store
from ebbwatch.streaming.ingest import ingest_log_stream


def _load_events(spark: SparkSession, log: str) -> DataFrame:
    return clean_events(read_log(spark, log))


def _print_scores(
    size: training.TableSize, results: Sequence[training.TrainingResult]
) -> None:
    print(f"{size.rows:,} rows, {size.churned:,} churned, {size.features} features")
    for result in results:
        print(
            f"{result.model.family:10}{result.source:9}weighted F1 {result.test.weighted_f1}"
        )


def run_etl(
    spark: SparkSession,
    log: str,
    level_report: str,
    page_report: str,
    song_report: str,
    features: str,
) -> None:
    """Turn a JSON-lines log into three reports and the feature table."""
    etl.run_etl(
        spark, log, etl.EtlOutputs(level_report, page_report, song_report, features)
    )


def reconcile(
    spark: SparkSession,
    level_report: str,
    page_report: str,
    song_report: str,
    features: str,
) -> None:
    """Check that the outputs of etl agree with each other, and fail if they do not."""
    checks = etl.reconcile(
        spark, etl.EtlOutputs(level_report, page_report, song_report, features)
    )
    checks.show()
    if not checks.where("NOT agrees").isEmpty():
        raise SystemExit("the outputs disagree")


def write_charts(
    spark: SparkSession,
    level_report: str,
    page_report: str,
    song_report: str,
    output: str,
) -> None:
    """Turn the three reports into chart series, as one CSV file each."""
    require_disjoint_paths(spark, [level_report, page_report, song_report, output])
    series = {
        "levels": charts.level_chart(spark, level_report),
        "pages": charts.page_chart(spark, page_report),
        "songs": charts.song_chart(spark, song_report),
    }
    for name, df in series.items():
        write_csv(
            df.repartition(1).sortWithinPartitions(*df.columns), f"{output}/{name}"
        )


def train(
    spark: SparkSession, features: str, forest: str, logistic: str, tree: str
) -> None:
    """Train any of the three classifiers not yet saved, and print every model's test score."""
    paths = training.ModelPaths(forest, logistic, tree)
    _print_scores(*training.run_training(spark, features, paths))


def study(spark: SparkSession, log: str, models: str) -> None:
    """Run a full grid search for all three model families on a raw log, and print ranked scores."""
    require_disjoint_paths(spark, [log, models])
    with temporary_table(_load_events(spark, log), "events") as events:
        _print_scores(*training.run_study(events, training.ModelPaths.under(models)))


def score(spark: SparkSession, log: str, model: str, scores: str) -> None:
    """Score the users in a raw log with a saved model."""
    require_disjoint_paths(spark, [log, model, scores])
    with temporary_table(_load_events(spark, log), "events") as events:
        scoring.score_log_with_model(events, model, scores)


def publish(
    spark: SparkSession, forest: str, logistic: str, tree: str, weights: str, nodes: str
) -> None:
    """Export the three saved models as plain tables of weights and tree nodes."""
    paths = training.ModelPaths(forest, logistic, tree)
    require_disjoint_paths(spark, [*paths, weights, nodes])
    models = {
        name: ChurnModel.load(spark, path) for name, path in paths._asdict().items()
    }
    scoring.publish_models(spark, models, weights, nodes)


def ingest_log(spark: SparkSession, log: str, table: str, quarantine: str) -> None:
    """Ingest a raw log into a typed table, quarantining malformed lines."""
    ingest.ingest_log(spark, log, table, quarantine)


def ingest_features(
    spark: SparkSession, files: str, table: str, quarantine: str
) -> None:
    """Ingest feature CSV files with differing page columns into one validated table."""
    ingest.ingest_feature_files(spark, files, table, quarantine)


def ingest_new(
    spark: SparkSession, log: str, table: str, quarantine: str, checkpoint: str
) -> None:
    """Append cleaned events from the log files that have landed since the last run."""
    ingest_log_stream(spark, log, table, quarantine, checkpoint).awaitTermination()


def merge(spark: SparkSession, log: str, delivery_id: str, stores: str) -> None:
    """Idempotently merge a raw log batch into the event, feature and page report stores."""
    require_disjoint_paths(spark, [log, stores])
    with temporary_table(_load_events(spark, log), "events") as events:
        received = events.withColumn("received_at", lit(datetime.now(UTC)))
        event_store.merge_delivery(
            Store(spark, f"{stores}/events"), delivery_id, received
        )
        feature_store.merge_delivery(
            Store(spark, f"{stores}/features"), delivery_id, events
        )
        report_store.merge_delivery(
            Store(spark, f"{stores}/page_report"), delivery_id, events
        )


def relabel(spark: SparkSession, stores: str) -> None:
    """Backfill churn labels on stored events for users who cancelled since the last relabel."""
    event_store.relabel(Store(spark, f"{stores}/events"))


def sample(spark: SparkSession, log: str, output: str) -> None:
    """Sample 1% of the users in each cohort and write their full histories as a raw log."""
    require_disjoint_paths(spark, [log, output])
    with temporary_table(_load_events(spark, log), "events") as events:
        ingest.write_log_sample(events, output)


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query on a dataset directory and write the result as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    require_disjoint_paths(spark, [data_dir, output])
    store_table(queries[name](spark, data_dir), output)


COMMANDS: dict[str, Callable[..., None]] = {
    "etl": run_etl,
    "reconcile": reconcile,
    "charts": write_charts,
    "train": train,
    "study": study,
    "score": score,
    "publish": publish,
    "ingest-log": ingest_log,
    "ingest-features": ingest_features,
    "ingest-new": ingest_new,
    "merge": merge,
    "relabel": relabel,
    "sample": sample,
    "query": query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from each command's docstring (help) and its parameters after ``spark``."""
    parser = argparse.ArgumentParser(
        "ebbwatch", description="Churn analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    args.pop("command")(build_session(), **args)
