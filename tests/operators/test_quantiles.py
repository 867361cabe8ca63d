import math
import random

import pytest
from pyspark.sql.functions import col, floor

from callblotter.operators.quantiles import compute_distribution, percentile
from tests.comparison import assert_same_rows
from tests.samples import make_df


@pytest.mark.parametrize("in_pieces", [False, True])
def test_percentiles_use_nearest_rank_method(spark, in_pieces):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.choices(range(40), k=size)) for size in (1, 2, 10, 11, 200)
    }
    df = make_df(
        spark,
        [(size, value) for size, values in groups.items() for value in values],
        "size int, value int",
    )
    distribution_df = compute_distribution(
        df, ["size"], "value", floor(col("value") / 6) if in_pieces else None
    )
    assert_same_rows(
        distribution_df.groupBy("size").agg(
            *(percentile("value", percent) for percent in (50, 90, 100))
        ),
        [
            (size, *(values[math.ceil(size * p / 100) - 1] for p in (50, 90, 100)))
            for size, values in groups.items()
        ],
    )
