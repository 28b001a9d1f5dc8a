"""Fault injection helpers that simulate job crashes."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.storage.tables import AppendedTable


def delete_last_commit(job_folder: str) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = Path(job_folder) / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def crash_at_append(call_number: int):
    """Make the job in the ``with`` block fail on table append ``call_number`` (1-based)."""
    original_append, calls = AppendedTable.append, []

    def failing_append(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise OSError("made-up failure")
        original_append(*args)

    with patch.object(AppendedTable, "append", failing_append):
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            yield
