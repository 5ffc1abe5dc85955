"""Test feature and model export, external model loading, model promotion and campaigns."""

from collections import Counter
from random import Random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from ebbwatch.jobs.promotion import promote_best_model, score_with_champion
from ebbwatch.jobs.scoring import score_log_with_model
from ebbwatch.jobs.training import evaluate_saved_models, train_and_test
from ebbwatch.models import recipes
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.models.foreign import IncompatibleModelError
from ebbwatch.models.linear import fitted_weights
from ebbwatch.models.training import train
from ebbwatch.operators.affinity import recommend_by_cooccurrence
from ebbwatch.plans import rollout
from ebbwatch.runtime import create_local_df
from ebbwatch.sources.tables import NODES_SCHEMA, WEIGHTS_SCHEMA
from tests.datasets import (
    CANCELLATION_PAGE,
    Event,
    make_events_df,
    make_user_history,
    make_feature_table,
    write_dataset,
)
from tests.helpers import (
    assert_same_rows,
    load_clean_log,
    snapshot_files,
    load_features_and_labels,
    collect_task_metrics,
    roc_auc,
    weighted_f1,
)


@pytest.fixture
def planted(spark):
    return make_feature_table(spark, make_user_history(Random(6), users=300))


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_model_trained_on_csv_scores_log_and_csv_consistently(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users = rollout.feature_csv_handover_job(spark, data_dir).toPandas()
    log = load_clean_log(data_dir)
    assert sorted(zip(users.user_id, users.churn)) == sorted(
        set(zip(log.user_id, log.churn))
    )
    expected_counts = (
        log[~log.page.isin(["Cancel", CANCELLATION_PAGE])]
        .groupby(["user_id", "page"])
        .size()
    )
    user_pages = (
        users.explode(["pages", "page_counts"]).dropna().set_index(["user_id", "pages"])
    )
    assert user_pages.page_counts.to_dict() == expected_counts.to_dict()
    assert (users.csv_probability - users.log_probability).abs().max() < 1e-6
    assert roc_auc(users.churn, users.log_probability) > 0.8


def test_single_class_exports_csv_without_model(spark, tmp_path):
    data_dir = write_dataset(tmp_path, listen_log=[Event("007")])
    expected = [("007", 0, ["Home"], [1], None, None)]
    assert_same_rows(rollout.feature_csv_handover_job(spark, data_dir), expected)
    assert rollout.model_publication_job(spark, data_dir).isEmpty()


def test_scoring_warns_on_missing_pages_and_raises_if_all_missing(
    spark, planted, tmp_path
):
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    train(recipes.TREE, planted).save(spark, model_path)
    with pytest.raises(ValueError, match="none of the model's pages"):
        score_log_with_model(
            make_events_df(spark, [Event(page="page_home")]), model_path, scores_path
        )
    with pytest.warns(UserWarning, match="Thumbs Up"):
        assert (
            score_log_with_model(
                make_events_df(spark, [Event()]), model_path, scores_path
            ).count()
            == 1
        )


def test_published_tables_reproduce_model_scores(spark, small_dir):
    published = rollout.model_publication_job(spark, small_dir).toPandas()
    _, labels = load_features_and_labels(small_dir)
    assert published.max_gap.max() < 1e-9 and set(published.users) == {len(labels)}
    assert published[published.model == "logistic"].weight.count() == 25
    roots = published[published.node_no == 1]
    assert roots.model.value_counts().to_dict() == {"forest": 20, "tree": 1}
    (tree,) = roots[roots.model == "tree"].itertuples()
    assert [tree.churn_share, tree.mean_probability] == pytest.approx(
        [labels.mean()] * 2
    )


def test_external_pipelines_are_loaded_or_rejected_but_never_overwritten(
    planted, tmp_path
):
    features_df = planted.rows.fillna(0)
    paths = {name: str(tmp_path / name) for name in ("named", "narrow")}
    label_indexer = StringIndexer(
        inputCol="churn", outputCol="y", stringOrderType="frequencyAsc"
    )
    assembler = VectorAssembler(inputCols=planted.names[:0:-1], outputCol="x")
    classifier = LogisticRegression(featuresCol="x", labelCol="y", maxIter=5)
    pipeline_model = Pipeline(stages=[label_indexer, assembler, classifier]).fit(
        features_df
    )
    pipeline_model.save(paths["named"])
    type(pipeline_model)(pipeline_model.stages[::2]).save(paths["narrow"])
    features_df.write.parquet(paths.setdefault("table", str(tmp_path / "table")))
    files_before = snapshot_files(tmp_path)

    (result,) = train_and_test(
        planted, [recipes.LOGISTIC], {"logistic": paths["named"]}, True
    )
    assert result.source == "loaded"
    assert_same_rows(
        result.model.score(planted).select("user_id", "probability", "prediction"),
        pipeline_model.transform(features_df).select(
            "user_id",
            vector_to_array("probability")[0],
            (1 - col("prediction")).cast("int"),
        ),
    )
    evaluations = evaluate_saved_models(planted, paths)
    assert evaluations["named"] == result.test
    assert (
        "23 features, not 24" in evaluations["narrow"]
        and "no complete" in evaluations["table"]
    )
    with pytest.raises(IncompatibleModelError):
        train_and_test(
            planted, [recipes.TREE], {"tree": paths["narrow"]}, reuse_saved=True
        )
    with pytest.raises(FileExistsError):
        train_and_test(planted, [recipes.TREE], {"tree": paths["named"]})
    assert snapshot_files(tmp_path) == files_before


def test_challenger_is_promoted_only_if_it_outperforms_published_models(
    spark, planted, tmp_path
):
    model_dir = str(tmp_path)
    num_churned = planted.rows.where("churn = 1").count()
    never_churn_df = create_local_df(spark, [("m", "intercept", -1.0)], WEIGHTS_SCHEMA)
    always_churn_df = create_local_df(
        spark, [("m", 0, 1, None, None, 1.0)], NODES_SCHEMA
    )
    results = {
        row.source: row
        for row in promote_best_model(
            planted, never_churn_df, always_churn_df, model_dir
        ).collect()
    }
    assert [source for source, row in results.items() if row.chosen] == ["new"]
    assert (
        len({(row.users, row.tp + row.fn, row.fp + row.tn) for row in results.values()})
        == 1
    )
    assert all(
        row.test_f1 == pytest.approx(weighted_f1(*row[3:7])) for row in results.values()
    )
    always_churn_f1 = weighted_f1(num_churned, 300 - num_churned, 0, 0)
    assert results["nodes"].all_users_f1 == pytest.approx(always_churn_f1)
    assert results["new"].all_users_f1 is None
    scores = score_with_champion(
        planted, never_churn_df, always_churn_df, model_dir
    ).collect()

    challenger_weights = fitted_weights(
        ChurnModel.load(spark, f"{model_dir}/challenger")
    ).items()
    equivalent_weights_df = create_local_df(
        spark, [("z", *entry) for entry in challenger_weights], WEIGHTS_SCHEMA
    )
    champion_df = promote_best_model(
        planted, equivalent_weights_df, always_churn_df, model_dir
    ).where("chosen")
    assert_same_rows(champion_df.select("source", "model"), [("weights", "z")])
    assert_same_rows(
        score_with_champion(planted, equivalent_weights_df, always_churn_df, model_dir),
        scores,
    )


def test_recommendations_are_exact_when_heavy_accounts_bypass_join(spark):
    rng = Random(2)
    catalogue = [f"song {i}" for i in range(150)]
    song_counts = [150, 90, 60, 40, 30, 25] + [rng.randint(1, 3) for _ in range(80)]
    songs_by_user = {
        str(user): rng.sample(catalogue, num_songs)
        for user, num_songs in enumerate(song_counts)
    }
    expected = []
    for user, user_songs in songs_by_user.items():
        cooccurrences = Counter(
            song
            for songs in songs_by_user.values()
            if user_songs[0] in songs
            for song in songs
        )
        if candidates := sorted(
            set(cooccurrences) - set(user_songs),
            key=lambda song: (-cooccurrences[song], song),
        ):
            expected.append((user, candidates[:3]))

    listens = [(user, song) for user, songs in songs_by_user.items() for song in songs]
    favourites = [(user, songs[0]) for user, songs in songs_by_user.items()]
    actual_df = recommend_by_cooccurrence(
        create_local_df(spark, listens, "user_id string, song string"),
        create_local_df(spark, favourites, "user_id string, favourite string"),
        min_heavy_songs=20,
    )
    assert_same_rows(actual_df, expected)


def test_recommendations_avoid_shuffling_song_pairs(spark, at_scale):
    rng = Random(3)
    catalogue = [f"song {i}" for i in range(2_000)]
    songs_by_user = {f"keen {user}": rng.sample(catalogue, 300) for user in range(60)}
    favourites = [(str(user), song) for user, song in enumerate(catalogue[:600])]
    songs_by_user |= {user: [song] for user, song in favourites}
    expected = []
    for user, favourite in favourites:
        cooccurrences = Counter(
            song
            for songs in songs_by_user.values()
            if favourite in songs
            for song in songs
        )
        if candidates := sorted(
            set(cooccurrences) - {favourite},
            key=lambda song: (-cooccurrences[song], song),
        ):
            expected.append((user, candidates[:3]))

    listens = [(user, song) for user, songs in songs_by_user.items() for song in songs]
    input_dfs = (
        create_local_df(spark, listens, "user_id string, song string"),
        create_local_df(spark, favourites, "user_id string, favourite string"),
    )
    task_metrics = collect_task_metrics(
        spark, lambda: assert_same_rows(recommend_by_cooccurrence(*input_dfs), expected)
    )
    assert task_metrics.rows_shuffled.sum() < 10 * len(listens)
