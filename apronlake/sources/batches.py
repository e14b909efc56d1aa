"""An append-only folder with exactly-once batch writes."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from apronlake.sources.files import Location

# Limit the micro-batch size when processing a backlog. Also raise maxFileAge: by default Spark
# skips a new file that is a week older than the latest, such as one restored from an archive.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 256 * 1024**3, "maxFileAge": "36500d"}


class BatchFolder:
    """Stores each batch in a subfolder, written to a staging path and then renamed into place.

    Appends are idempotent per batch ID, so a batch can be retried after a failure. Like Spark's
    own checkpoints, this requires a file system with atomic renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        write_options: Mapping[str, str | int] | None = None,
    ):
        self.path = path
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._format = file_format
        self._write_options = write_options or {}

    def append(self, df: DataFrame, batch_id: str) -> None:
        target_dir = self._root / f"batch-{batch_id}"
        if target_dir.exists():
            return
        staging_dir = self._root / f"_drafts/{uuid.uuid4().hex}"
        df.select(*self._schema.names).write.save(
            staging_dir.path, self._format, **self._write_options
        )
        staging_dir.move_to(target_dir)

    def read(self) -> DataFrame:
        self._root.make_folder()
        return self._spark.read.load(
            self.path, self._format, self._schema, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        self._root.make_folder()
        return self._spark.readStream.load(
            self.path,
            self._format,
            self._schema,
            recursiveFileLookup=True,
            **FILE_STREAM_OPTIONS,
        )
