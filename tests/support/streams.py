"""Feed rows to a streaming job one micro-batch at a time."""

from __future__ import annotations

import random
from functools import partial

from tests.support.tables import write_rows
from wakeline.location import Location
from wakeline.sources.tables import read_table, stream_files


class FileStreamSource:
    """A streaming source directory that receives one Parquet file per batch."""

    def __init__(self, spark, path, table):
        self.path = path
        self._spark = spark
        self._table = table
        self._files = 0

    def deliver(self, rows):
        """Write the rows to a new file and return a streaming DataFrame over the whole directory."""
        self._files += 1
        write_rows(self.path / f"part-{self._files}.parquet", self._table, rows)
        return stream_files(self._spark, str(self.path), self._table)


def split_into_random_batches(rows, num_batches, seed=0):
    """Randomly split the rows of a ``Dataset`` table into ``num_batches`` batches."""
    rows = [vars(row) for row in rows]
    random.Random(seed).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


def run_with_restarts(job_factory, source, batches):
    """Process each batch with a new job instance. The second batch fails once before it is checkpointed."""
    for batch_index, rows in enumerate(batches):
        stream_df = source.deliver(rows)
        if batch_index == 1:
            job_factory().run_and_fail(stream_df)
        job = job_factory().run(stream_df)
    return job


class StreamTestHarness:
    """The dataset, file source and output ``folder`` for one streaming test scenario."""

    def __init__(self, spark, dataset, path):
        self.data = dataset
        self.folder = Location(spark, str(path / "output"))
        self.table = partial(read_table, spark, dataset.path)
        self.inbox = partial(FileStreamSource, spark, path / "inbox")

    def run(self, table_name, job_factory):
        """Run a job over a table split randomly into four batches, plus one empty batch."""
        batches = split_into_random_batches(self.data.rows(table_name), 4)
        return run_with_restarts(
            job_factory, self.inbox(table_name), [*batches[:2], [], *batches[2:]]
        )
