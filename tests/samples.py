"""Builders for small input tables. All calls, locations and reports in the tests are synthetic."""

import itertools
import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callblotter.schemas import CALL_FIELDS, CODE_FIELDS, CRIME_TYPE
from callblotter.sources.tables import table_path

START = datetime(2024, 9, 2)

_TIMESTAMP_TYPE = pa.timestamp("us")
_DELIVERY_COLUMNS = {
    "file_id": pa.int64(),
    "file_name": pa.string(),
    "delivered_at": _TIMESTAMP_TYPE,
    "content": pa.string(),
}
_STORED_COLUMNS = {
    "service_calls": dict.fromkeys(CALL_FIELDS, pa.string()),
    "call_messages": {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int32(),
        "topic": pa.string(),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "msg_timestamp": _TIMESTAMP_TYPE,
        "timestamp_type": pa.int32(),
    },
    "call_files": _DELIVERY_COLUMNS,
    "radio_codes": dict.fromkeys(CODE_FIELDS, pa.string()),
    "code_files": _DELIVERY_COLUMNS,
    "tuning_runs": {
        "run_id": pa.int64(),
        **dict.fromkeys(["query_name", "param", "param_value"], pa.string()),
        "max_offsets_per_trigger": pa.int64(),
        **dict.fromkeys(
            ["trigger_seconds", "shuffle_partitions", "topic_partitions"], pa.int32()
        ),
        "producer_rate": pa.float64(),
    },
    "progress_reports": {
        "run_id": pa.int64(),
        "logged_at": _TIMESTAMP_TYPE,
        "report": pa.string(),
    },
}


def timestamp_at(minutes: float) -> datetime:
    """Return `START` (a Monday at 00:00) plus the given number of minutes."""
    return START + timedelta(minutes=minutes)


def call(kind: str | None = "Noise", minute: float = 0, **fields: object) -> dict:
    """Build a complete call record with crime type `kind`, timestamped `minute` minutes after `START`."""
    day_start = f"{timestamp_at(minute):%Y-%m-%d}T00:00:00.000"
    return {
        "crime_id": "1",
        CRIME_TYPE: kind,
        "report_date": day_start,
        "call_date": day_start,
        "offense_date": day_start,
        "call_time": f"{timestamp_at(minute):%H:%M}",
        "call_date_time": timestamp_at(minute).isoformat(timespec="milliseconds"),
        "disposition": "HAN",
        "address": "1 Elm St",
        "city": "Eastville",
        "state": "XA",
        "agency_id": "1",
        "address_type": "Street",
        "common_location": None,
        **fields,
    }


def make_delivery(file_id: int, content: list | str | None, minute: float = 0) -> dict:
    """Build a file delivery record. List content is serialized as a multiline JSON array."""
    text = (
        json.dumps(content, indent=1, ensure_ascii=False)
        if isinstance(content, list)
        else content
    )
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.json",
        "delivered_at": timestamp_at(minute),
        "content": text,
    }


def make_code(code: str | None, description: str | None) -> dict:
    return {"disposition_code": code, "description": description}


def make_progress_report(
    run_id: int,
    batch_id: object,
    num_rows: object = 100,
    duration_ms: object = 500,
    **fields: object,
) -> dict:
    """Build a streaming progress log entry."""
    report = {
        "name": "counts",
        "timestamp": "2024-09-02T00:00:00.000Z",
        "batchId": batch_id,
        "numInputRows": num_rows,
        "inputRowsPerSecond": 10.0,
        "processedRowsPerSecond": 200.0,
        "durationMs": {"addBatch": 1, "triggerExecution": duration_ms},
        "stateOperators": [],
        **fields,
    }
    return {"run_id": run_id, "logged_at": START, "report": json.dumps(report)}


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from `rows`, interpreting timestamps as UTC."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


class DataFolder:
    """A folder of initially empty test tables. Each write appends one Parquet file."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._file_numbers = itertools.count()
        self._offsets = itertools.count()
        for table in _STORED_COLUMNS:
            Path(table_path(self.path, table)).mkdir(parents=True)
            self.add(table, [])

    def add(self, table: str, rows: Iterable[dict]) -> None:
        arrow_table = pa.Table.from_pylist(
            list(rows), pa.schema(_STORED_COLUMNS[table])
        )
        pq.write_table(
            arrow_table,
            f"{table_path(self.path, table)}/{next(self._file_numbers):04d}.parquet",
        )

    def send(
        self, *values: dict | bytes | None, minute: float = 0, partition: int = 0
    ) -> None:
        """Append messages to the topic at the next offsets, all with the same timestamp."""
        self.add(
            "call_messages",
            [self.message(value, minute, partition) for value in values],
        )

    def message(
        self, value: dict | bytes | None, minute: float = 0, partition: int = 0
    ) -> dict:
        return {
            "msg_offset": next(self._offsets),
            "msg_partition": partition,
            "topic": "calls",
            "msg_value": (
                json.dumps(value, ensure_ascii=False).encode()
                if isinstance(value, dict)
                else value
            ),
            "msg_timestamp": timestamp_at(minute),
            "timestamp_type": 0,
        }
