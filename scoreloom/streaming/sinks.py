"""Output sinks for streaming jobs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.storage.folders import Folder
from scoreloom.storage.scratch import new_scratch_path, scratch_scope
from scoreloom.storage.tables import AppendedTable, StoredTable

logger = logging.getLogger(__name__)


class FileSink:
    """An exactly-once Parquet sink for an append-only stream."""

    def __init__(self, rows: DataFrame, folder: Folder) -> None:
        self._rows = rows
        self._path = folder.path

    def writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            self._path
        )

    def stream(self) -> DataFrame:
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self._path
        )


def get_printed_records_table(folder: Folder) -> AppendedTable:
    """Return the text table that stores every record a job emits, one per line."""
    return AppendedTable(folder / "records", "printed STRING", "text")


class LateEventSink(AppendedTable):
    """A side output for events that violate a job's ordering requirement."""

    def __init__(self, folder: Folder, schema: str) -> None:
        super().__init__(folder / "stragglers", schema)

    def report(self, rows: DataFrame, row_count: int, load_id: str) -> None:
        """Append the rows and log a warning if ``row_count`` is nonzero."""
        if row_count:
            self.append(rows, load_id)
            logger.warning(
                "%d events came out of order; see %s", row_count, self._folder.path
            )


def make_idempotent_batch_writer(
    table: StoredTable,
    write_fn: Callable[[DataFrame, str], None],
    *,
    then: Callable[[str], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """Build a ``foreachBatch`` function that is idempotent when Spark replays a batch.

    Args:
        write_fn: Called with the batch and its load id, unless ``table`` already has that load.
            It must either write the load to ``table`` as its last step or change nothing at all.
        then: Called with the load id if the table has the load, to write output derived from it.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if table.has(load_id):
            # Spark commits a batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(batch_df.sparkSession):
                write_fn(batch_df, load_id)
        if then and table.has(load_id):
            then(load_id)

    return write_batch


def show_on_console(rows: DataFrame, rows_per_batch: int) -> StreamingQuery:
    """Start a query that prints each batch to standard output for interactive monitoring."""
    writer = rows.writeStream.format("console").options(
        numRows=rows_per_batch, truncate=False
    )
    return writer.start(checkpointLocation=new_scratch_path(rows.sparkSession))
