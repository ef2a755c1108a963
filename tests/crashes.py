"""Simulate a streaming job crash by modifying its checkpoint."""

from pathlib import Path


def uncommit_last_batch(checkpoint_dir: Path) -> None:
    """Delete the last commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
