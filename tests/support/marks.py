"""Pytest marks for parametrizing tests over jobs and data folders."""

from itertools import product

import pytest


def parametrize_jobs(
    *jobs: str, folders: tuple[str, ...] = ("sample", "odd")
) -> pytest.MarkDecorator:
    """Parametrize a test by job and folder, as used by the ``rows`` and ``data_dir`` fixtures."""
    return pytest.mark.parametrize(("job", "folder"), list(product(jobs, folders)))
