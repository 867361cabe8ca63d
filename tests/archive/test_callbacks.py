import pytest

from callblotter.archive import jobs
from tests.comparison import assert_same_rows
from tests.samples import call

MINUTES_PER_DAY = 1440


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the number of shuffle records written. AQE must be disabled."""

    def sum_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_records_written(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())


def test_replicates_only_calls_near_time_bucket_start(spark, folder, session_settings):
    session_settings({"spark.sql.adaptive.enabled": False})
    folder.add(
        "service_calls", [call(minute=day * MINUTES_PER_DAY) for day in range(400)]
    )
    assert (
        400 <= count_shuffled_rows(jobs.callback_rates(spark, folder.path)) <= 2.3 * 400
    )


def test_aggregates_duplicate_calls_before_shuffle(spark, folder, session_settings):
    session_settings({"spark.sql.adaptive.enabled": False})
    folder.add("service_calls", [call()] * 5000 + [call(minute=3)])
    rates_df = jobs.callback_rates(spark, folder.path)
    assert 0 < count_shuffled_rows(rates_df) < 10
    assert_same_rows(rates_df, [("HAN", 5001, 5000, 5000 / 5001, 3.0)])


@pytest.mark.parametrize("first_day", [0, -19_973], ids=["recent calls", "around 1970"])
@pytest.mark.parametrize("hours", [24, 5])
def test_callback_window_has_millisecond_precision_across_time_buckets(
    spark, folder, first_day, hours
):
    start_minute = first_day * MINUTES_PER_DAY
    window_minutes = hours * 60.0
    for outcome, gap in {
        "on time": window_minutes,
        "too late": window_minutes + 1 / 60_000,
    }.items():
        calls = [
            call(minute=start_minute + i * gap, address=outcome, disposition=outcome)
            for i in range(10)
        ]
        folder.add("service_calls", calls)
    assert_same_rows(
        jobs.callback_rates(spark, folder.path, hours),
        [("on time", 10, 9, 0.9, window_minutes), ("too late", 10, 0, 0.0, None)],
    )


def test_counts_duplicate_calls_and_excludes_incomplete_calls(spark, folder):
    assert_same_rows(jobs.callback_rates(spark, folder.path), [])
    folder.add("service_calls", [call("", disposition=None)] * 2 + [call("", 10)] * 2)
    for overrides in (
        {"kind": None},
        {"address": None},
        {"address": ""},
        {"call_date_time": None},
    ):
        folder.add(
            "service_calls",
            [call(**{"kind": "", "minute": minute, **overrides}) for minute in (5, 15)],
        )
    assert_same_rows(
        jobs.callback_rates(spark, folder.path),
        [(None, 2, 2, 1.0, 10.0), ("HAN", 2, 0, 0.0, None)],
    )
