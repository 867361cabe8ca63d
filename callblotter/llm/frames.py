"""Column expressions and DataFrame transformations shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    substring,
    when,
)

from callblotter.functions.digests import text_digest
from callblotter.llm.arrays import CHUNK_BYTES, chunk_batches, slice_by_text_size
from callblotter.operators.joins import join_group_summary
from callblotter.plans.evaluation import with_columns_once
from callblotter.plans.sizing import BROADCAST_LIMIT_BYTES, measure_size_bytes
from callblotter.sources.tables import table_path

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels`, `pages` or `embeddings` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table))


def clean_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def short_digest(text: Column | str) -> Column:
    """Return a 128-bit digest of the text, long enough to make collisions negligible."""
    return substring(text_digest(text), 1, 16)


def normalised_words(text: Column) -> Column:
    """Split the text into lowercase tokens of letters, marks and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def indices(count: Column) -> Column:
    """Return the array 0 to `count` - 1, or null if `count` is not positive, so that exploding it yields no rows."""
    return when(count > 0, sequence(lit(0), count - 1))


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_lookup_by_size(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join wide rows to a checkpointed lookup table, using null-safe equality on the join keys.

    A lookup within the broadcast limit is broadcast to avoid shuffling `df`. A larger one forces a sort-merge join,
    regardless of Spark's size estimate, so adaptive query execution can split skewed partitions.
    """
    can_broadcast = measure_size_bytes(lookup) <= BROADCAST_LIMIT_BYTES
    return join_group_summary(
        df, broadcast(lookup) if can_broadcast else lookup.hint("merge"), keys, how
    )


def map_text_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow` to chunks with a bounded `text` size."""
    _limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(lambda batches: func(chunk_batches(batches)), schema)


def with_text_results(
    docs: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add or replace the columns in `schema` by running `func` as an Arrow UDF, without a shuffle.

    `func` receives the full texts of a size-bounded chunk of rows, followed by `extra_cols`.
    """

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in slice_by_text_size(columns[0])
            ]
        )

    _limit_arrow_batches(docs.sparkSession)
    temp_col = temp_column_name()
    computed = with_columns_once(
        docs,
        **{temp_col: arrow_udf(compute_in_chunks, schema)(clean_text(), *extra_cols)},
    )
    fields = computed.schema[temp_col].dataType.names
    return computed.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as each batch sent to Python has several off-heap copies."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, CHUNK_BYTES * 7 // 8)
