"""Size checks for choosing between physical execution strategies."""

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16

# By default Spark gives a scan task at least 4 MB of files. A sixteenth of that, as compressed JSON,
# already takes longer to parse than to shuffle.
_BYTES_PER_SCAN_TASK = 4 * 1024 * 1024
_BYTES_PER_PARSING_TASK = _BYTES_PER_SCAN_TASK // 16


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of `df` by scanning its rows rather than estimating from file sizes."""
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    row_bytes = octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise let Spark choose the join strategy."""
    return broadcast(df) if measure_size_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def count_rows_from_footers(df: DataFrame) -> int:
    """Sum the row counts in the Parquet footers of the input files of `df`, without scanning the data."""
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsparkSession.sessionState().newHadoopConf()
    path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_class = getattr(jvm, "java.net.URI")
    open_file = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open
    row_count = 0
    for file_uri in df.inputFiles():
        with closing(open_file(hadoop_conf, path_class(uri_class(file_uri)))) as reader:
            row_count += reader.getRecordCount()
    return row_count


def repartition_for_parsing(df: DataFrame, input_bytes: int, *keys: str) -> DataFrame:
    """Repartition by `keys` if the input files are so small that most cores would be idle during parsing.

    An input large enough to use the available cores is returned unchanged.
    """
    parse_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _BYTES_PER_PARSING_TASK,
    )
    scan_tasks = input_bytes // _BYTES_PER_SCAN_TASK + 1
    return df.repartition(parse_tasks, *keys) if parse_tasks > 2 * scan_tasks else df
