"""Helpers for running a streaming job one batch at a time."""

from pathlib import Path

from lotpulse.streaming.replay import replay
from lotpulse.streaming.running import await_termination
from tests.building import reading, make_dataframe


class IncrementalJobRunner:
    """Runs a job on one input batch at a time, restarting it from its checkpoint for each."""

    def __init__(self, spark, base_dir, start, *schemas):
        self.spark = spark
        self.folder = base_dir
        self.start = start
        self.layouts = schemas
        self.checkpoint = f"{base_dir}/checkpoint"
        self.streams = self.query = None

    def deliver(self, *rows_per_source):
        sources = (
            [make_dataframe(self.spark, *pair)]
            for pair in zip(self.layouts, rows_per_source)
        )
        replay(self._start, f"{self.folder}/inbox", *sources)

    def replay_last_batch(self):
        """Restart as if the job had stopped after writing the last batch but before committing it."""
        for commits_dir in Path(self.checkpoint).rglob("commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()
        await_termination(self._start(*self.streams))

    def state_rows(self):
        return sum(
            state.numRowsTotal for state in self.query.lastProgress.stateOperators
        )

    def _start(self, *streams):
        self.streams = streams
        self.query = self.start(*streams, self.checkpoint)
        return self.query


def make_reading_with_id(reading_id, value, minute, **fields):
    """Build a reading with an explicit `reading_id`."""
    return reading(value, minute, reading_id=reading_id, **fields)
