import pytest

from callblotter.operators.calls import parse_call_events, count_by_type, enrich_calls
from callblotter.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import timestamp_at, call, make_code


@pytest.fixture
def events(spark, folder):
    # The last two messages are intentionally malformed.
    folder.send(
        call("Trespasser", 1),
        call("Trespasser", 1),
        call("Burglary", 2, disposition="ZZZ", address=None),
        call("Burglary", 3, disposition=None),
        call("Burglary", disposition="ARR", call_date_time="not a date"),
        call("", 4, disposition="ARR"),
        b"{bad",
        None,
    )
    return parse_call_events(read_table(spark, folder.path, "call_messages"))


def test_count_includes_duplicates_and_requires_type_disposition_and_event_time(events):
    assert collect_rows(count_by_type(events)) == [
        ("Trespasser", 2),
        ("", 1),
        ("Burglary", 1),
    ]


def test_enrichment_keeps_unmatched_calls_and_fans_out_on_duplicate_codes(
    spark, folder, events
):
    folder.add(
        "radio_codes",
        [
            make_code("HAN", "Handled"),
            make_code("HAN", "Done"),
            make_code("ARR", "Arrest"),
            make_code(None, "None"),
        ],
    )
    assert_same_rows(
        enrich_calls(events, read_table(spark, folder.path, "radio_codes")),
        [
            *[
                (timestamp_at(1), "Trespasser", "Handled"),
                (timestamp_at(1), "Trespasser", "Done"),
            ]
            * 2,
            (timestamp_at(2), "Burglary", None),
            (timestamp_at(3), "Burglary", None),
            (None, "Burglary", "Arrest"),
            (timestamp_at(4), "", "Arrest"),
            *[(None, None, None)] * 2,
        ],
    )
