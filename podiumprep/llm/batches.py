"""Exactly-once processing of sequentially numbered batches."""

from collections.abc import Callable

from podiumprep.sources.commits import Commit, CommitLog


def commit_once(
    log: CommitLog, batch_number: int, apply_batch: Callable[[Commit | None], Commit]
) -> Commit:
    """Return the batch's commit, calling ``apply_batch`` with the latest commit if it has none yet.

    Batches are numbered consecutively from 1. Out-of-order batches are rejected, because the
    skipped batches would later be indistinguishable from replays.
    """
    latest_commit = log.latest()
    expected_number = latest_commit.number + 1 if latest_commit else 1
    if not 1 <= batch_number <= expected_number:
        raise ValueError(
            f"{log.folder} expects batch {expected_number} next, not {batch_number}"
        )
    return (
        apply_batch(latest_commit)
        if batch_number == expected_number
        else log.get(batch_number)
    )
