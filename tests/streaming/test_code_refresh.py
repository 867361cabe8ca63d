from dataclasses import replace

from callblotter.sources.tables import open_call_topic, read_table
from callblotter.streaming.code_refresh import describe_with_refresh
from callblotter.streaming.runner import StreamJob
from callblotter.streaming.settings import CATCH_UP
from tests.comparison import assert_same_rows
from tests.samples import call, make_code, make_delivery


def test_running_query_loads_new_code_table_versions_and_skips_malformed_files(
    spark, folder
):
    folder.add("radio_codes", [make_code("HAN", "Original")])
    for minute in (0, 10, 20, 10**6):
        folder.send(call(), minute=minute)
    # One delivery per trigger; the second file is intentionally truncated.
    deliveries = iter(
        [
            [],
            [make_delivery(1, [make_code("HAN", "Reworded")], 10)],
            [make_delivery(2, "[{", 15)],
            [make_delivery(3, [], 25)],
        ]
    )

    def read_files():
        folder.add("code_files", next(deliveries))
        return read_table(spark, folder.path, "code_files")

    job = StreamJob(
        open_call_topic(spark, folder.path), "refresh", replace(CATCH_UP, cap=1)
    )
    enriched_df = describe_with_refresh(
        job, read_table(spark, folder.path, "radio_codes"), read_files
    )
    assert_same_rows(
        enriched_df.select("msg_offset", "file_id", "description"),
        [(0, None, "Original"), (1, 1, "Reworded"), (2, 1, "Reworded"), (3, 3, None)],
    )
