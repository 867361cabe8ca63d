"""Runtime configuration for streaming jobs."""

import threading
from dataclasses import dataclass

from callblotter.streaming.sinks import Sink, console_sink

# Defaults for the maximum messages per micro-batch, the trigger interval and the allowed lateness.
DEFAULT_CAP = 2000
DEFAULT_TRIGGER_SECONDS = 30
DEFAULT_WATERMARK = "60 minutes"


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job. The defaults suit a live topic.

    Attributes:
        cap: Maximum messages per micro-batch, the main trade-off between throughput and latency. None reads
            all available messages.
        trigger_seconds: Interval between micro-batch starts. None processes the available messages without
            pausing and then terminates, even on a live topic.
        time_limit_seconds: Stop the query after this long. Completed micro-batches are retained.
        watermark: Allowed lateness of a call, for jobs that close time windows.
        close_windows: Also apply the watermark to the windows of the enriched counts, trending types and
            surge alerts. This bounds their state, but calls older than the watermark are dropped.
        shuffle_partitions: Number of shuffle and state partitions; fixed once state is checkpointed. Defaults
            to the session's setting, or one per core if that is unset.
        source: Topic address. Defaults to the data directory's `call_messages`.
        state_dir: Directory for the job's offsets, state and output. A run resumes from any existing state
            there. If unset, each run starts from the earliest offset in a new directory.
        sink: Additional destination for each trigger's rows, called after they are stored.
        input_complete: Consume the topic until another thread sets this event, then drain it and terminate.
        stop_request: Setting this event from another thread stops the query.
    """

    cap: int | None = DEFAULT_CAP
    trigger_seconds: float | None = DEFAULT_TRIGGER_SECONDS
    time_limit_seconds: float | None = None
    watermark: str = DEFAULT_WATERMARK
    close_windows: bool = False
    shuffle_partitions: int | None = None
    source: str | None = None
    state_dir: str | None = None
    sink: Sink | None = None
    input_complete: threading.Event | None = None
    stop_request: threading.Event | None = None

    def __post_init__(self) -> None:
        for name in ("cap", "time_limit_seconds", "shuffle_partitions"):
            value = getattr(self, name)
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}.")
        if self.trigger_seconds is not None and self.trigger_seconds < 0:
            raise ValueError(
                f"trigger_seconds must not be negative, but is {self.trigger_seconds}."
            )
        if self.sink is console_sink and self.cap is None:
            raise ValueError(
                "Printing needs a cap, since all rows of a micro-batch pass through one process."
            )

    @property
    def window_watermark(self) -> str | None:
        """The watermark for jobs whose windows stay open unless `close_windows` is set."""
        return self.watermark if self.close_windows else None

    @property
    def stop_requested(self) -> bool:
        return self.stop_request is not None and self.stop_request.is_set()


# Process the entire backlog as fast as possible, then terminate.
CATCH_UP = StreamSettings(cap=None, trigger_seconds=None)
