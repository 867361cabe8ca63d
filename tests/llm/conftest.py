import re
from contextlib import contextmanager

import pytest

from tests.llm.corpus import executed_plans, next_query_number


@pytest.fixture
def only_built_ins(spark):
    """Return a context manager that fails if any query or checkpoint uses Python UDFs or Cartesian/nested loop joins."""

    @contextmanager
    def check_query_plans():
        start_execution_id = next_query_number(spark)
        yield
        plans = executed_plans(spark, start_execution_id)
        assert len(plans) > 1
        assert not re.search(
            "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin",
            "".join(plans),
        )

    return check_query_plans


@pytest.fixture
def no_broadcasts(monkeypatch, session_settings):
    """Disable broadcast joins so lookups that grow with the corpus are joined as they would be at scale."""
    monkeypatch.setattr("callblotter.llm.frames.BROADCAST_LIMIT_BYTES", -1)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
