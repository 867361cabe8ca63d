import json

import pytest

from callblotter.feeds import jobs, records
from callblotter.schemas import CRIME_TYPE
from callblotter.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import call, make_delivery


def test_profile_previews_local_file_and_sorts_frequencies_descending(
    spark, tmp_path, capsys
):
    crime_types = ["Fight", "Noise", "Noise", "Theft", "Theft", "Theft", None]
    export_path = tmp_path / "calls.json"
    export_path.write_text(
        json.dumps(
            [
                call(crime_type, crime_id=f"id-{n}")
                for n, crime_type in enumerate(crime_types)
            ],
            indent=2,
        )
    )
    profile = collect_rows(
        jobs.profile_call_files(spark, ".", json_path=str(export_path))
    )
    assert [row[2:] for row in profile if row[0] == "frequency"] == [
        ("Theft", 3),
        ("Noise", 2),
        ("Fight", 1),
    ]
    assert capsys.readouterr().out.count("id-") == 5


def test_missing_key_is_profiled_as_null_but_not_listed_as_column(spark, folder):
    folder.add(
        "call_files",
        [
            make_delivery(
                1,
                '[{}, {"address_type": null, "address_type": "Street", "unit": null}]',
            )
        ],
    )
    assert_same_rows(
        jobs.profile_call_files(spark, folder.path, preview=0),
        [
            ("non_null", "address_type", None, 1),
            ("non_null", "unit", None, 0),
            ("min", "call_date", None, None),
            ("max", "call_date", None, None),
            ("value", "address_type", "Street", None),
            ("value", "address_type", None, None),
            ("value", CRIME_TYPE, None, None),
            ("distinct", "address_type", None, 2),
            ("distinct", CRIME_TYPE, None, 1),
        ],
    )


def test_marks_earliest_delivery_of_duplicate_content_as_new(spark, folder):
    files = [
        make_delivery(1, [call()], 9),
        make_delivery(2, [call()], 3),
        make_delivery(3, []),
        make_delivery(4, []),
        make_delivery(5, ""),
    ]
    folder.add("call_files", files)
    assert_same_rows(
        jobs.audit_call_deliveries(spark, folder.path).select(
            "file_id", "status", "repeat_of"
        ),
        [
            (1, "repeat", 2),
            (2, "new", None),
            (3, "empty", None),
            (4, "empty", None),
            (5, "unreadable", None),
        ],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_preview_is_independent_of_partitioning(spark, folder, capsys, partitions):
    folder.add(
        "call_files",
        [
            make_delivery(file_id, [{"crime_id": file_id}, {"a.b": "x"}])
            for file_id in range(99, 19, -1)
        ],
    )
    folder.add(
        "call_files",
        [make_delivery(file_id, '[{"crime_id": "cut off"},') for file_id in range(20)],
    )
    preview_df = records.show_first_records(
        read_table(spark, folder.path, "call_files").repartition(partitions), 3
    )
    assert collect_rows(preview_df) == [
        (1, 20, 0, "20", None),
        (2, 20, 1, None, "x"),
        (3, 21, 0, "21", None),
    ]
    assert "|crime_id|a.b " in capsys.readouterr().out
