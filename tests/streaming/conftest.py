from dataclasses import replace

import pytest

from callblotter.streaming.settings import CATCH_UP, StreamSettings


@pytest.fixture
def resumable(output_dir) -> StreamSettings:
    """Return settings that make each run resume from the previous checkpoint and read only new messages."""
    return replace(CATCH_UP, state_dir=output_dir, shuffle_partitions=2)
