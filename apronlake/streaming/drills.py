"""Simulate lake writer recovery using recorded messages, isolated from the production lake."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from apronlake import schemas
from apronlake.sources.batches import BatchFolder
from apronlake.sources.lakes import FolderLake
from apronlake.streaming.lake_writer import DEFAULT_SUBMISSION, start_lake_writer
from apronlake.streaming.runs import AVAILABLE_NOW, finish


class RecoverySimulation:
    """Simulates a lake writer outage at ``stop_at`` under ``folder`` as messages keep arriving."""

    def __init__(self, messages_df: DataFrame, stop_at: datetime, folder: str):
        is_before_stop = col("appended_at") < stop_at
        self._before = messages_df.filter(is_before_stop)
        self._after = messages_df.filter(~is_before_stop)
        self._topic = BatchFolder(
            messages_df.sparkSession, f"{folder}/topic", schemas.TOPIC_MESSAGE
        )
        self.lake = FolderLake(messages_df.sparkSession, f"{folder}/lake")

    def run_until_stop(self) -> None:
        """Write the messages appended before ``stop_at``."""
        self._topic.append(self._before, "before-stop")
        self._run(DEFAULT_SUBMISSION)

    def resume(self) -> None:
        """Restart from the checkpoint, reading only messages that have not been written yet."""
        self._topic.append(self._after, "after-stop")
        self._run(DEFAULT_SUBMISSION)

    def replay(self) -> None:
        """Start a new submission that reprocesses the entire topic and appends it to the lake."""
        self._topic.append(self._after, "after-stop")
        self._run("replay")

    def _run(self, submission: str) -> None:
        finish(
            start_lake_writer(
                self._topic.read_stream(), self.lake, AVAILABLE_NOW, submission
            )
        )
