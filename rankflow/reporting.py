"""Job metrics and warnings, reported through the ``rankflow`` logger."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame

log = logging.getLogger("rankflow")
# Jobs report metrics by default. A level above INFO skips both computing and logging them.
log.setLevel(log.level or logging.INFO)

Measure = Callable[[], Mapping[str, object]]

LATER_VIEWS_NOTICE = "Uses page views made after the display. Valid for attribution, not as a forecast of clicks."


def report(title: str, measure: Measure) -> None:
    """Log metrics at INFO level, or print them to stderr if logging is not configured.

    ``measure`` may trigger Spark jobs, so it is called only if INFO is enabled.
    """
    if not log.isEnabledFor(logging.INFO):
        return
    message = f"{title}: " + ", ".join(
        f"{name}={value}" for name, value in measure().items()
    )
    if log.hasHandlers():
        log.info(message)
    else:
        print(message, file=sys.stderr)


@contextmanager
def reporting_meanwhile() -> Iterator[Callable[[str, Measure], None]]:
    """Yield a non-blocking :func:`report`. Reports run in order on a background thread and are awaited on exit."""
    with ThreadPoolExecutor(1) as pool:
        futures = []
        yield lambda title, measure: futures.append(pool.submit(report, title, measure))
        for future in futures:
            future.result()


def mark_uses_later_views(df: DataFrame, *columns: str) -> DataFrame:
    """Set a metadata flag on columns that depend on views made after the display, and log a leakage warning.

    File sinks propagate the flag by writing a notice file next to the data.
    """
    log.warning("%s: %s", ", ".join(columns), LATER_VIEWS_NOTICE)
    for column in columns:
        df = df.withMetadata(
            column, {"uses_later_views": True, "comment": LATER_VIEWS_NOTICE}
        )
    return df


def uses_later_views(df: DataFrame) -> bool:
    """Return whether any column was flagged by :func:`mark_uses_later_views`."""
    return any(field.metadata.get("uses_later_views") for field in df.schema)
