"""Pass unprocessed lake files to the incremental jobs."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from apronlake.plans.incremental_warehouse import IncrementalWarehouse
from apronlake.sources.lakes import FolderLake, Lake, MicroBatchLake
from apronlake.streaming.runs import AVAILABLE_NOW, finish, start_foreach_batch


def follow_lake(
    lake: FolderLake, progress: str, handler: Callable[[Lake, str], object]
) -> None:
    """Call ``handler`` with the files committed since the last call, in named increments.

    ``progress`` is the checkpoint folder that tracks processed files. Exceptions from ``handler``
    propagate, and the next call retries that increment with the same files and name. Submissions
    are processed sequentially so that the handler's target tables have one writer at a time.
    """
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        try:
            handler(MicroBatchLake(batch_df), increment)
        except Exception as error:
            errors.append(error)
            raise

    for name, stream_df in lake.streams().items():
        try:
            finish(
                start_foreach_batch(
                    stream_df, f"{progress}/{name}", AVAILABLE_NOW, process_batch
                )
            )
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise


def refresh_incrementally(lake: FolderLake, warehouse: IncrementalWarehouse) -> bool:
    """Load new lake files into the warehouse and return whether all checks passed."""
    follow_lake(lake, f"{warehouse.folder}/progress", warehouse.add)
    return warehouse.run_checks()
