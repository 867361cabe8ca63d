"""Console output of a full DataFrame without holding all rows in driver memory."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

ROWS_PER_PAGE = 2000


def print_table(df: DataFrame, title: str) -> None:
    """Print all rows in order, paginated and untruncated. Unlike `show`, this fetches one partition at a time."""
    strings_df = df.select(
        [coalesce(df[i].cast("string"), lit("NULL")) for i in range(len(df.columns))]
    )
    row_iterator = strings_df.toLocalIterator()
    while page := list(islice(row_iterator, ROWS_PER_PAGE)):
        widths = [max(map(len, column)) for column in zip(df.columns, *page)]
        lines = [df.columns, ["-" * width for width in widths], *page]
        table = "\n".join(
            " | ".join(map(str.ljust, line, widths)).rstrip() for line in lines
        )
        print(f"{title}\n{table}\n", flush=True)
