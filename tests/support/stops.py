"""Fault injection: fail a job after its files are written but before they are marked complete."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from shelfdrift.sources import files


@contextmanager
def stopped_at(version: str, after_publishing: bool = False) -> Iterator[None]:
    """Make the enclosed job fail when it commits the version whose path ends with ``version``."""
    original_publish = files.publish_text

    def failing_publish(spark, path: str, text: str) -> None:
        is_target = path.rpartition("/")[0].endswith(version)
        if after_publishing or not is_target:
            original_publish(spark, path, text)
        if is_target:
            raise OSError("stopped by the test")

    with mock.patch.object(files, "publish_text", failing_publish):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
