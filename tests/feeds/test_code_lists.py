from callblotter.feeds import jobs
from tests.comparison import assert_same_rows
from tests.samples import make_code, make_delivery


def test_merges_only_newer_parseable_snapshots(spark, folder, output_dir):
    def run_merge():
        return jobs.merge_code_editions(spark, folder.path, output_dir)

    folder.add(
        "radio_codes", [make_code("HAN", "Handled"), make_code("OLD", "Dropped")]
    )
    folder.add(
        "code_files",
        [
            make_delivery(
                1,
                [
                    make_code("HAN", "Settled"),
                    make_code("HAN", "Done"),
                    make_code("HAN", None),
                ],
                minute=10,
            )
        ],
    )
    expected_after_first_merge = [
        ("HAN", "Done", 1, False),
        ("OLD", "Dropped", None, True),
    ]
    assert_same_rows(run_merge(), expected_after_first_merge)
    # File 2 is intentionally truncated.
    folder.add(
        "code_files",
        [
            make_delivery(2, "[{}", minute=20),
            make_delivery(3, [make_code("HAN", "Stale")], minute=5),
        ],
    )
    assert_same_rows(run_merge(), expected_after_first_merge)
    folder.add("code_files", [make_delivery(4, [], minute=30)])
    assert_same_rows(
        run_merge(), [("HAN", "Done", 1, True), ("OLD", "Dropped", None, True)]
    )
