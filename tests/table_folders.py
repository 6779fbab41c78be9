"""The folders of test tables, from the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


def data_dirs() -> list[str]:
    """Small table sets: the smallest scale and, when present, the copy
    with nulls, repeated rows and repeated keys."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    out = [str(Path(root) / "sf0.001")]
    odd = Path(root) / "odd"
    if odd.is_dir():
        out.append(str(odd))
    return out


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)
