"""Fault injection helpers for simulating job crashes."""

from pathlib import Path
from unittest.mock import patch

from sandtable.sources.filesystem import Folder


class InjectedFailure(Exception):
    """A failure raised deliberately by a test."""


def fail_before_publish():
    """Return a context manager that fails a job after it writes data but before it publishes."""
    return patch.object(Folder, "publish_text", side_effect=InjectedFailure)


def remove_last_checkpoint_commit(out_dir):
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in Path(out_dir).glob("_checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
