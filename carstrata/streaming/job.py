"""Base classes for streaming jobs: checkpointing, triggers and graceful shutdown."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carstrata.session import with_isolated_session
from carstrata.storage.location import Location
from carstrata.storage.tables import AppendTable

DEFAULT_POLL_SECONDS = 30.0

AfterBatchCallback = Callable[[int], None]


class StreamJob(ABC):
    """Writes a stream to ``table`` in micro-batches, using ``progress`` as the checkpoint location.

    Spark checkpoints a batch only after it is written, so an interruption in between makes the next run
    replay that batch. Table writes are idempotent per batch, which makes every job exactly-once.

    Each run uses an isolated session, so its configuration never leaks to the caller or to other jobs.
    ``after_batch`` is called with each batch id after the write and before the checkpoint commit.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, table: AppendTable, progress: Location):
        self.spark = stream.sparkSession
        self.stream = stream
        self.table = table
        self.progress = progress

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch. Implementations must be idempotent.

        Each action on the batch rereads its source unless the batch is persisted. It is unpersisted afterwards.
        """

    def register(self) -> None:
        """Update the catalog entries for the job's tables."""
        self.table.register()

    def drain(self, after_batch: AfterBatchCallback | None = None) -> None:
        """Process all currently available input, blocking until done."""
        query = self._start({"availableNow": True}, after_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self.register()

    def start(
        self,
        poll_seconds: float = DEFAULT_POLL_SECONDS,
        after_batch: AfterBatchCallback | None = None,
    ) -> RunningJob:
        """Start the job in the background, polling for new input at the given interval."""

        def on_batch_written(batch_id: int) -> None:
            self.register()
            if after_batch:
                after_batch(batch_id)

        self.register()
        return RunningJob(
            self._start(
                {"processingTime": f"{round(poll_seconds * 1000)} milliseconds"},
                on_batch_written,
            )
        )

    def _start(
        self, trigger: dict, after_batch: AfterBatchCallback | None
    ) -> StreamingQuery:
        if not self.progress.exists() and self.table.has_batch(0):
            # Batch ids would restart from 0, and the table would mistake new batches for replays.
            raise ValueError(
                f"{self.table.folder} was filled under other progress than {self.progress}"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                self._take(batch_df, batch_id)
            finally:
                batch_df.unpersist()
            if after_batch:
                after_batch(batch_id)

        writer = (
            with_isolated_session(self.stream, self._settings())
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(
            outputMode=self.output_mode, checkpointLocation=self.progress.path
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)

    def _settings(self) -> dict[str, str]:
        return {}


class StatefulJob(StreamJob):
    """A streaming job with keyed state. Each batch contains the keys it inserted or updated.

    ``state_partitions`` is fixed by the first run, so size it for the eventual number of keys.
    """

    output_mode = "update"

    def __init__(
        self,
        stream: DataFrame,
        table: AppendTable,
        progress: Location,
        state_partitions: int,
    ):
        super().__init__(stream, table, progress)
        self.state_partitions = state_partitions

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark commits state as a side effect of evaluating the batch, and requires this for replays too.
            batch_df.write.format("noop").mode("append").save()
        super()._take(batch_df, batch_id)

    def _settings(self) -> dict[str, str]:
        return {"spark.sql.shuffle.partitions": str(self.state_partitions)}


class RunningJob:
    """A handle to a background job. As a context manager, it stops the job on exit."""

    def __init__(self, query: StreamingQuery):
        self.query = query

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all input received so far has been written."""
        # The first call may return based on a directory listing that started before the latest files arrived.
        self.query.processAllAvailable()
        self.query.processAllAvailable()

    def is_healthy(self) -> bool:
        """Return whether the job is still running, or raise its exception if it has failed."""
        if error := self.query.exception():
            raise error
        return self.query.isActive

    def stop(self, timeout_seconds: float = 60.0) -> None:
        """Stop after the current batch. The next run resumes there, replaying the batch if it exceeded the timeout."""
        deadline = time.monotonic() + timeout_seconds
        while (
            self.query.isActive and self._is_storing() and time.monotonic() < deadline
        ):
            time.sleep(0.02)
        self.query.stop()

    def _is_storing(self) -> bool:
        status = self.query.status
        return status["isTriggerActive"] and status["isDataAvailable"]
