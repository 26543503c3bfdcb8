"""Fault injection for interrupting a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tonearm.sources import files


@contextmanager
def stopped_before_marking(*path_parts: str) -> Iterator[None]:
    """Inject and expect a failure after the data is written, just before the marker whose path contains all `path_parts`."""
    original_write_text = files.write_text

    def write_or_fail(spark, path, text):
        if all(part in path for part in path_parts):
            raise InterruptedError("stopped on purpose")
        original_write_text(spark, path, text)

    with patch.object(files, "write_text", write_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
