"""Completeness and ordering checks for the topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    lit,
    octet_length,
    struct,
)

from callblotter.functions.conditions import first_matching_case
from callblotter.functions.digests import row_digest
from callblotter.operators.codec import decode_calls, decode_files
from callblotter.operators.ordered import (
    ROWS_PER_BLOCK,
    same_as_previous,
    filter_with_previous_row,
)
from callblotter.schemas import CALL_FIELDS


def reconcile(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile export files with the topic by `crime_id`. A call version is identified by the hash of its fields."""

    def select_versions(calls: DataFrame, from_file: bool) -> DataFrame:
        return calls.filter(col("crime_id").isNotNull()).select(
            "crime_id",
            row_digest(*CALL_FIELDS).alias("version"),
            lit(from_file).alias("from_file"),
        )

    file_record_count = col("filed")
    message_count = col("sent")
    status = first_matching_case(
        lost=F.sum(message_count) == 0,
        unexpected=F.sum(file_record_count) == 0,
        changed=bool_or((file_record_count == 0) | (message_count == 0)),
        repeated=bool_or(file_record_count != message_count),
    ).otherwise("same")
    return (
        select_versions(decode_files(files), True)
        .union(select_versions(decode_calls(messages), False))
        .groupBy("crime_id", "version")
        .agg(
            count_if("from_file").alias("filed"),
            count_if(~col("from_file")).alias("sent"),
        )
        .groupBy("crime_id")
        .agg(
            F.sum(file_record_count).alias("file_records"),
            F.sum(message_count).alias("messages"),
            status.alias("status"),
        )
    )


def audit_partitions(
    messages: DataFrame, offsets_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Report each partition's share of messages, offset gaps and out-of-order timestamps.

    Consecutive messages are compared in blocks of offsets. The unpartitioned window that computes the shares
    runs only on the aggregated rows, one per topic partition.
    """
    is_gap = col("msg_offset") - 1 > col("previous.msg_offset")
    is_out_of_order = col("msg_timestamp") < col("previous.msg_timestamp")
    anomalies = filter_with_previous_row(
        messages.select("msg_partition", "msg_offset", "msg_timestamp"),
        same_as_previous("msg_partition") & (is_gap | is_out_of_order),
        order=["msg_partition", "msg_offset"],
        block=struct("msg_partition", floor(col("msg_offset") / offsets_per_block)),
        section=struct(
            "msg_partition", floor(col("msg_offset") / offsets_per_block**2)
        ),
    )
    anomaly_counts = anomalies.groupBy("msg_partition").agg(
        count_if(is_gap).alias("gaps"),
        count_if(is_out_of_order).alias("stamp_reversals"),
    )
    totals = messages.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(octet_length("msg_value")).alias("value_bytes"),
    )
    partition_stats = totals.join(anomaly_counts, "msg_partition", "left").fillna(0)
    return partition_stats.select(
        "msg_partition",
        "messages",
        (col("messages") / F.sum("messages").over(Window.partitionBy())).alias("share"),
        "first_offset",
        "last_offset",
        "gaps",
        "stamp_reversals",
        (col("last_offset") - col("first_offset") + 1 - col("messages")).alias(
            "missing_offsets"
        ),
        "value_bytes",
    )
