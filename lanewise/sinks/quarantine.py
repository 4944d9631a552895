"""Quarantine malformed input, or fail fast in strict mode."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from lanewise.storage.location import Location
from lanewise.storage.versioned import save_table


class MalformedInputError(ValueError):
    """Raised when a job encounters malformed input in strict mode."""


def raise_if_malformed(faults: DataFrame) -> None:
    """Raise :class:`MalformedInputError` if ``faults`` is not empty."""
    bad_record = faults.first()
    if bad_record is not None:
        raise MalformedInputError(
            f"Malformed input, for example: {bad_record.asDict()}"
        )


@contextmanager
def quarantining(
    faults: DataFrame, out: Location, strict: bool = False
) -> Iterator[None]:
    """Save ``faults`` to the ``quarantine`` table under ``out`` in the background while the ``with`` block runs.

    If ``strict``, any malformed record raises :class:`MalformedInputError` instead, before the block starts.
    """
    if strict:
        raise_if_malformed(faults)
        yield
        return
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            inheritable_thread_target(out.spark)(save_table), faults, out / "quarantine"
        )
        yield
        future.result()
