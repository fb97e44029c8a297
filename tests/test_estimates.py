"""Test sketches against exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5

from pagetide.models import bots, forecast
from pagetide.plans import estimates
from pagetide.plans.shared_sql import EVENTS, sliding_windows_sql
from pagetide.plans.storage_sql import UPSERT_DOMAIN_PAGES
from pagetide.sources.dataset import Dataset
from tests.comparing import as_tuples, assert_same_rows, run_sql
from tests.odd_tables import at, write_tables


@pytest.fixture(scope="module")
def large_data(data_root):
    return data_root / "sf0.1"


@pytest.fixture(params=["large_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, data_dir):
    return as_tuples(run_sql(sql, data_dir))


def write_history(events, data_dir):
    """Write synthetic (time, domain, user name, bot flag) events and return the data directory."""
    rows = [
        (
            seq,
            event_time,
            event_time,
            domain,
            seq,
            "Page",
            f"/wiki/{seq}",
            user_name,
            None,
            is_bot,
        )
        for seq, (event_time, domain, user_name, is_bot) in enumerate(events)
    ]
    return str(write_tables(data_dir, {"page_creates": rows}))


def assert_close_counts(estimated, exact):
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(3, 0.1 * count) for error, count in errors)
    assert np.mean([error <= max(2, 0.03 * count) for error, count in errors]) >= 0.95
    assert min(estimated.values()) >= 1


def test_approx_page_counts_are_within_tolerance(spark, data):
    exact = query_exact_rows(
        f"SELECT domain, count(*) FROM ({UPSERT_DOMAIN_PAGES}) GROUP BY ALL", data
    )
    estimated = as_tuples(estimates.approx_domain_page_counts(spark, str(data)))
    assert_close_counts(dict(estimated), dict(exact))


def test_window_creator_counts_are_within_tolerance_and_event_counts_exact(spark, data):
    sql = f"SELECT as_of, count(*), count(DISTINCT user_name) FROM {sliding_windows_sql(EVENTS)} GROUP BY ALL"
    estimated = as_tuples(estimates.approx_window_creators(spark, str(data)))
    assert_close_counts(
        {row[:2]: row[2] for row in estimated},
        {row[:2]: row[2] for row in query_exact_rows(sql, data)},
    )


def test_approx_top_creators_includes_heavy_hitters_and_excludes_infrequent_users(
    spark, data
):
    exact = dict(
        query_exact_rows(
            "SELECT user_name, count(*) FROM page_creates GROUP BY ALL", data
        )
    )
    total = sum(exact.values())
    estimated = dict(as_tuples(estimates.approx_top_creators(spark, str(data))))
    assert {
        name for name, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for name, estimate in estimated.items():
        assert exact[name] >= 0.003 * total
        assert abs(estimate - exact[name]) <= 0.001 * total


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    delay_expr = "(epoch_us(arrived_at) - epoch_us(event_time)) / 1e6"
    sql = f"SELECT domain, list_sort(list({delay_expr})) FROM page_creates GROUP BY ALL"
    delays = dict(query_exact_rows(sql, data))
    rows = as_tuples(estimates.approx_arrival_delays(spark, str(data)))
    assert {row[0]: row[1] for row in rows} == {
        name: len(values) for name, values in delays.items()
    }
    for domain, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays[domain], value) + 1
            max_rank = bisect_right(delays[domain], value)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_approx_known_pages_has_no_false_negatives(spark, data):
    stored_pages = set(query_exact_rows("FROM stored_domain_pages", data))
    rows = as_tuples(estimates.approx_known_pages(spark, str(data)))
    membership = {(domain, uri): maybe_stored for domain, uri, maybe_stored in rows}
    assert membership.keys() == set(
        query_exact_rows("SELECT domain, uri FROM page_creates", data)
    )
    assert all(membership[page] for page in membership.keys() & stored_pages)
    new_pages = membership.keys() - stored_pages
    assert sum(membership[page] for page in new_pages) <= 0.01 * len(new_pages) + 5


def test_bot_classifier_has_high_holdout_auc_and_is_deterministic(spark, large_data):
    result_df = estimates.bot_classifier(spark, str(large_data))
    labels_sql = f"""SELECT user_name, event_time::DATE, bool_or(is_bot) FROM {EVENTS}
        WHERE event_time >= '2024-01-29' GROUP BY ALL"""
    assert_same_rows(result_df.drop("bot_score"), run_sql(labels_sql, large_data))
    scores = result_df.toPandas()
    bot_count = scores.is_bot.sum()
    human_count = (~scores.is_bot).sum()
    bot_rank_sum = scores.bot_score.rank()[scores.is_bot].sum()
    assert (bot_rank_sum - bot_count * (bot_count + 1) / 2) / (
        bot_count * human_count
    ) >= 0.9
    assert scores.bot_score.between(0, 1).all()
    assert_same_rows(estimates.bot_classifier(spark, str(large_data)), result_df)


def test_unflagged_user_with_bot_behavior_gets_high_bot_score(spark, tmp_path):
    def make_session(user_name, day, interval_seconds, is_bot):
        event_times = [
            at(f"{day} 08:00") + timedelta(seconds=step * interval_seconds)
            for step in range(6)
        ]
        return [
            (event_time, "a.example", user_name, is_bot) for event_time in event_times
        ]

    events = make_session("", 29, 3, False) + make_session("SlowBot", 29, 700, True)
    for i in range(10):
        events += make_session(f"Fast {i}", 28, 2 + i, True)
        events += make_session(f"Slow {i}", 28, 300 + 90 * i, False)
    scored_df = estimates.bot_classifier(spark, write_history(events, tmp_path))
    scores = dict(as_tuples(scored_df.select("user_name", "bot_score")))
    assert scores[""] > 0.9 and scores["SlowBot"] < 0.1


def test_bot_features_ignore_names_ids_and_labels(spark, odd_data):
    events_df = Dataset(spark, str(odd_data)).events()
    masked_df = events_df.withColumns(
        {"user_name": md5("user_name"), "user_id": lit(1), "is_bot": ~col("is_bot")}
    )
    feature_dfs = [
        bots.daily_examples(df).select("behavior") for df in (masked_df, events_df)
    ]
    assert_same_rows(*feature_dfs)


def test_forecast_outperforms_zero_and_previous_day_baselines(spark, large_data):
    sql = f"SELECT domain, event_hour, count(*) FROM {EVENTS} GROUP BY ALL"
    hourly_counts = {row[:2]: row[2] for row in query_exact_rows(sql, large_data)}
    rows = as_tuples(estimates.hourly_volume_forecast(spark, str(large_data)))
    training_domains = {domain for domain, hour in hourly_counts if hour.day < 30}
    assert len({row[:2] for row in rows}) == len(rows) == 24 * len(training_domains)
    assert all(row[2] == hourly_counts.get(row[:2], 0) and row[3] >= 0 for row in rows)
    actuals, forecasts = np.array([row[2:] for row in rows]).T
    previous_day = [
        hourly_counts.get((domain, hour - timedelta(days=1)), 0)
        for domain, hour, *_ in rows
    ]
    error, *baseline_errors = (
        ((actuals - predicted) ** 2).sum() for predicted in (forecasts, previous_day, 0)
    )
    assert error < 0.8 * min(baseline_errors)


def test_forecast_captures_daily_seasonality_and_ignores_outliers(spark, tmp_path):
    def make_events(domain, day, hour, count):
        return [(at(f"{day} {hour}:30"), domain, "Ann", False)] * count

    events = (
        make_events("old", 23, 12, 1)
        + make_events("old", 27, 12, 500)
        + make_events("gone", 10, 12, 3)
    )
    for day in range(24, 30):
        events += make_events("old", day, 12, 8) + make_events("old", day, 23, 2)
    events += make_events("", 28, 23, 1) + make_events("", 29, 10, 4)
    result_df = estimates.hourly_volume_forecast(spark, write_history(events, tmp_path))
    assert result_df.count() == 3 * 24
    nonzero_df = result_df.where("forecast > 0").select(
        "domain", F.hour("event_hour"), "forecast"
    )
    forecasts = {row[:2]: row[2] for row in as_tuples(nonzero_df)}
    assert 0 < forecasts.pop(("gone", 12)) < 0.1 and 0 < forecasts.pop(("", 23)) < 1
    expected = {("old", 12): 8, ("old", 23): 2, ("", 10): 4}
    assert forecasts == pytest.approx(expected, abs=0.01)


def test_year_old_history_still_affects_forecast(spark, tmp_path):
    def forecast_at_noon(prior_year_count):
        event_times = [at("20 12:30").replace(year=2023)] * prior_year_count + [
            at("29 12:30")
        ] * 4
        data_dir = write_history(
            [(event_time, "a", "Ann", False) for event_time in event_times], tmp_path
        )
        return (
            estimates.hourly_volume_forecast(spark, data_dir)
            .agg(F.max("forecast"))
            .first()[0]
        )

    assert 3.9 < forecast_at_noon(4) < forecast_at_noon(5)


def test_forecast_does_not_leak_future_data(spark, odd_data):
    events_df = Dataset(spark, str(odd_data)).events()
    day = at("30 00:00")
    with_future_df = forecast.forecast_day(events_df, day)
    without_future_df = forecast.forecast_day(
        events_df.where(col("event_time") < day), day
    )
    assert_same_rows(with_future_df.drop("amount"), without_future_df.drop("amount"))


def test_creator_clusters_are_compact_converged_and_deterministic(spark, data):
    result_df = estimates.creator_segments(spark, str(data))
    profiles_sql = f"""SELECT user_name, count(*), count(DISTINCT domain), count(DISTINCT event_hour),
        count(*) FILTER (is_bot) / count(*) FROM {EVENTS} GROUP BY ALL"""
    assert_same_rows(result_df.drop("segment"), run_sql(profiles_sql, data))
    rows = np.array([row[1:] for row in as_tuples(result_df)])
    points = np.column_stack([np.log(rows[:, :3]), rows[:, 3]])
    segments = rows[:, 4].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.99
    assert (
        assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert_same_rows(estimates.creator_segments(spark, str(data)), result_df)
