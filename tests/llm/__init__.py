"""Tests of the operators that prepare training text."""

import os

from tests.conftest import data_root


def tables(name: str) -> str:
    """Folder of test tables of this name."""
    return os.path.join(data_root(), name)
