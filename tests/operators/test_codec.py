import json

import pytest

from callblotter.operators.codec import decode_calls, encode_calls
from callblotter.schemas import CALL_FIELDS, COUNTED_FIELDS
from callblotter.sources.tables import read_table
from tests import plain
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df, read_stored_rows


@pytest.mark.parametrize(
    "fields", [CALL_FIELDS, COUNTED_FIELDS], ids=["all fields", "some fields"]
)
def test_decoding_matches_python_reference(spark, data_dir, fields):
    columns = ["msg_partition", "msg_offset", *fields]
    assert_same_rows(
        decode_calls(read_table(spark, data_dir, "call_messages"), fields).select(
            columns
        ),
        [
            tuple(row[name] for name in columns)
            for row in plain.read_topic_calls(data_dir)
        ],
    )


def test_non_string_values_decode_as_json_text(spark):
    message = (
        b'{"crime_id": 24, "city": {"a": [1, "b"]}, "state": true, "Address": "x"}'
    )
    decoded_df = decode_calls(make_df(spark, [(message,)], "msg_value binary"))
    assert_same_rows(
        decoded_df.select("crime_id", "city", "state", "address"),
        [("24", '{"a":[1,"b"]}', "true", None)],
    )


def test_encoding_includes_null_fields_and_round_trips(spark, odd_data):
    expected = [
        tuple(row.values()) for row in read_stored_rows(odd_data, "service_calls")
    ]
    encoded_df = encode_calls(read_table(spark, odd_data, "service_calls"))
    assert {tuple(json.loads(value)) for (value,) in collect_rows(encoded_df)} == {
        CALL_FIELDS
    }
    assert_same_rows(decode_calls(encoded_df).select(*CALL_FIELDS), expected)
