from callblotter.plans.sizing import broadcast_if_small, count_rows_from_footers


def test_footer_row_counts_are_summed_across_files_regardless_of_path(spark, tmp_path):
    row_counts = {
        str(tmp_path / "100% of a day"): 70,
        str(tmp_path / "late"): 5,
        str(tmp_path / "empty"): 0,
    }
    for path, row_count in row_counts.items():
        spark.range(0, row_count, numPartitions=3).write.parquet(path)
    assert count_rows_from_footers(spark.read.parquet(*row_counts)) == 75


def test_table_above_limit_gets_no_broadcast_hint(spark):
    df = spark.range(2_000_000)
    assert broadcast_if_small(df) is df
