"""Check sketches, sampling, calibration, bootstrapping and the Markov chain against brute force."""

from math import ceil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from ebbwatch.functions.times import DAY_MS, EPOCH
from ebbwatch.operators import calibration, evaluation, markov, sketches
from ebbwatch.operators.sampling import sample_users_stratified
from ebbwatch.plans import estimates
from ebbwatch.plans.behaviour import cancel_reach_probability
from ebbwatch.plans.evaluation import f1_confidence_interval, score_calibration
from ebbwatch.plans.ingestion import user_sample
from ebbwatch.runtime import create_local_df, materialize
from ebbwatch.sources.tables import read_events
from tests.datasets import CANCELLATION_PAGE, Event, make_events_df
from tests.helpers import assert_same_rows, load_clean_log, collect_rows, weighted_f1


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request, at_scale):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def load_labelled_scores(data_dir, output_col):
    return pd.read_parquet(f"{data_dir}/score_log.parquet").dropna(
        subset=["label", output_col]
    )


def test_approx_user_distincts_are_close_to_exact_counts(spark, data_dir):
    events_by_user = load_clean_log(data_dir).groupby("user_id")
    actual = estimates.approx_user_distincts(spark, data_dir).toPandas()
    actual = actual.set_index("user_id").sort_index()
    assert actual.events.to_dict() == events_by_user.size().to_dict()
    assert actual.songs_estimate.values == approx_count(events_by_user.song.nunique())
    assert actual.sessions_estimate.values == approx_count(
        events_by_user.session_id.nunique()
    )
    assert ((actual.songs_estimate == 0) == (events_by_user.song.count() == 0)).all()


def test_distinct_estimates_handle_high_cardinality_and_empty_song_title(spark):
    id_col = col("id")
    large_user_df = spark.range(300_000).select(
        lit("huge"), id_col, (id_col % 90_000).cast("string")
    )
    small_user_df = create_local_df(
        spark, [("tiny", 0, "")], "user_id string, session_id bigint, song string"
    )
    actual = sorted(
        collect_rows(
            sketches.estimate_user_distincts(small_user_df.union(large_user_df))
        )
    )
    assert actual == [
        ("huge", 300_000, approx_count(90_000), approx_count(300_000)),
        ("tiny", 1, 1, 1),
    ]


def test_approx_active_users_are_close_to_exact_counts(spark, data_dir):
    events = load_clean_log(data_dir).dropna(subset="ts_ms")
    events = events.assign(day=events.ts_ms // DAY_MS)
    actual = estimates.approx_active_users(spark, data_dir).collect()
    assert len(actual) == events.groupby(["churn", "day"]).ngroups
    for row in actual:
        cohort = events[events.churn == row.churn]
        age_days = (row.activity_date - EPOCH).days - cohort.day
        assert row.events == (age_days == 0).sum()
        for window in (1, 7, 28):
            assert row[f"users_{window}d"] == approx_count(
                cohort.user_id[age_days.between(0, window - 1)].nunique()
            )


def test_approx_feature_quantiles_have_bounded_rank_error(spark, data_dir):
    users = pd.read_parquet(f"{data_dir}/user_history.parquet")
    actual = (
        estimates.approx_feature_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("pct")
    )
    assert len(actual) == 2 * 24 * 6
    for (churn, feature), quantiles in actual.groupby(["churn", "feature"]):
        values = users[feature][users.churn == churn].dropna()
        assert (
            quantiles.estimate.is_monotonic_increasing
            and quantiles.estimate.isin(values).all()
        )
        for row in quantiles.itertuples():
            assert row.n == len(values)
            assert (values < row.estimate).sum() <= (row.pct + 1) / 100 * row.n + 1
            assert (values <= row.estimate).sum() >= (row.pct - 1) / 100 * row.n - 1


def test_sample_has_exact_stratum_sizes_and_complete_user_histories(spark, data_dir):
    event_counts = load_clean_log(data_dir).groupby(["user_id", "churn"]).size()
    sample = (
        user_sample(spark, data_dir).toPandas().set_index(["user_id", "churn"]).events
    )
    assert sample.to_dict().items() <= event_counts.to_dict().items()
    expected_sizes = {
        churn: ceil(size / 100)
        for churn, size in event_counts.groupby("churn").size().items()
    }
    assert sample.groupby("churn").size().to_dict() == expected_sizes


def test_sample_depends_on_seed_but_not_partitioning(spark, at_scale, odd_dir):
    def collect_sample(df, seed):
        return set(sample_users_stratified(df, one_in=3, seed=seed).collect())

    events_df = read_events(spark, odd_dir)
    assert (
        collect_sample(events_df, 1)
        == collect_sample(events_df.repartition(7), 1)
        != collect_sample(events_df, 2)
    )


def test_isotonic_calibration_matches_min_max_formula(spark, data_dir):
    scores = load_labelled_scores(data_dir, "probability")
    expected = []
    for model, model_scores in scores.groupby("model"):
        points = (
            model_scores.groupby("probability").label.agg(["count", "sum"]).astype(int)
        )
        scored, churned = (np.append(0, points[name].cumsum()) for name in points)
        fitted = np.zeros(len(points))
        for start in range(len(points)):
            rates = (churned[start + 1 :] - churned[start]) / (
                scored[start + 1 :] - scored[start]
            )
            fitted[start:] = np.maximum(
                fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
            )
        expected += [(model, *row) for row in points.assign(fitted=fitted).itertuples()]
    assert_same_rows(score_calibration(spark, data_dir), expected)


def test_saved_calibration_applies_to_unseen_scores(spark):
    points = [("m", 0.2, 4, 2), ("m", 0.4, 4, 0), ("m", 0.8, 2, 2)]
    schema = "model string, probability double, scored bigint, churned bigint"
    calibration_df = materialize(
        calibration.fit_calibration(create_local_df(spark, points, schema)), "steps"
    )
    expected = [("m", 0.0, 0.25), ("m", 0.79999, 0.25), ("m", 1.0, 1.0)]
    expected += [("m", None, None), ("unknown", 0.5, None)]
    scores_df = create_local_df(
        spark, [row[:2] for row in expected], "model string, probability double"
    )
    assert_same_rows(calibration.apply_calibration(scores_df, calibration_df), expected)


def test_bootstrap_interval_matches_row_resampling(spark, data_dir):
    scores = load_labelled_scores(data_dir, "prediction")
    rng = np.random.default_rng(15)

    def compute_f1(outcomes):
        tn, fp, fn, tp = np.bincount(outcomes, minlength=4)
        return weighted_f1(tp, fp, fn, tn)

    intervals = f1_confidence_interval(spark, data_dir).collect()
    assert {row.model for row in intervals} == set(scores.model)
    for row in intervals:
        model_scores = scores[scores.model == row.model]
        outcomes = (2 * model_scores.label + model_scores.prediction).astype(int).values
        assert (row.scored, row.weighted_f1) == (
            len(model_scores),
            pytest.approx(compute_f1(outcomes)),
        )
        resampled_f1 = [
            compute_f1(rng.choice(outcomes, len(outcomes))) for _ in range(3_000)
        ]
        low, high = np.percentile(resampled_f1, [2.5, 97.5])
        assert (row.f1_low, row.f1_high) == pytest.approx(
            (low, high), abs=(high - low) / 10
        )
    assert_same_rows(f1_confidence_interval(spark, data_dir), intervals)


def test_weighted_f1_can_beat_baseline_despite_low_churn_recall(spark):
    schema = "model string, tp bigint, fp bigint, fn bigint, tn bigint"
    confusion_df = create_local_df(spark, [("m", 3, 3, 13, 44)], schema)
    overall = evaluation.build_leaderboard(confusion_df).first()
    assert (overall.weighted_f1, overall.baseline_f1) == pytest.approx(
        (0.7005, 0.6375), abs=5e-5
    )
    assert (
        evaluation.per_class_metrics(confusion_df).where("label = 1").first().class_f1
        == 3 / 11
    )


def test_reach_probabilities_match_transition_matrix_power(spark, data_dir):
    events = (
        load_clean_log(data_dir)
        .dropna(subset=["ts_ms", "page"])
        .sort_values(["ts_ms", "page"])
    )
    visits = events.page.value_counts()
    transition_counts = pd.crosstab(
        events.page, events.groupby(["user_id", "session_id"]).page.shift(-1)
    )
    transition_counts = transition_counts.reindex(
        index=visits.index, columns=visits.index, fill_value=0
    )
    transition_matrix = transition_counts.div(visits, axis=0)
    transition_matrix.loc[CANCELLATION_PAGE] = (
        visits.index == CANCELLATION_PAGE
    ).astype(float)
    reach_probs = np.linalg.matrix_power(transition_matrix.values, 2**20)[
        :, visits.index.get_loc(CANCELLATION_PAGE)
    ]
    expected = visits.to_frame().assign(chances=reach_probs).itertuples()
    assert_same_rows(cancel_reach_probability(spark, data_dir), expected)


@pytest.mark.parametrize("pages_per_block", [1, markov.PAGES_PER_BLOCK])
def test_reach_probabilities_are_independent_of_block_size(spark, pages_per_block):
    sessions = [
        ["A", "A", "B", "A"],
        ["B", CANCELLATION_PAGE, "Dead end"],
        *[["A"], ["B"]] * 98,
    ]
    events = [
        Event(session_id=session_id, ts_ms=ts_ms, page=page)
        for session_id, pages in enumerate(sessions)
        for ts_ms, page in enumerate(pages)
    ]
    # Excluding self-loops, A -> B, B -> A and B -> target each have transition probability 1/100.
    expected = [("A", 101, 1 / 9999), ("B", 100, 100 / 9999)]
    expected += [(CANCELLATION_PAGE, 1, 1.0), ("Dead end", 1, 0.0)]
    actual = markov.reach_probabilities(
        make_events_df(spark, events), pages_per_block=pages_per_block
    )
    assert_same_rows(actual, expected)


def test_large_markov_chain_with_cycle_matches_dense_solution(spark):
    rng = np.random.default_rng(0)
    pages = [*map(str, range(3_000)), CANCELLATION_PAGE]
    sessions = [
        [page_index, *rng.integers(2, len(pages), 1)]
        for page_index in range(2, len(pages))
    ]
    sessions += [[0, 1] * 100 + [3_000], [0, 1] * 50 + [7]]
    visits = np.bincount(np.concatenate(sessions))
    transition_matrix = np.zeros((len(pages), len(pages)))
    for session in sessions:
        np.add.at(
            transition_matrix, (session[:-1], session[1:]), 1 / visits[session[:-1]]
        )
    transition_matrix[-1] = 0
    identity = np.eye(len(pages))
    reach_probs = np.linalg.solve(identity - transition_matrix, identity[-1])
    expected = zip(pages, visits.tolist(), reach_probs.tolist(), strict=True)

    events = [
        Event(session_id=session_id, ts_ms=ts_ms, page=pages[page_index])
        for session_id, session in enumerate(sessions)
        for ts_ms, page_index in enumerate(session)
    ]
    assert_same_rows(
        markov.reach_probabilities(make_events_df(spark, events)), expected
    )


def test_gmres_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(markov, "RESTART", 3)
    with pytest.raises(ArithmeticError):
        markov.gmres(lambda x: np.roll(x, 1), np.eye(10)[0])
