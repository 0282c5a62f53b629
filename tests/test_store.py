"""The table store: atomic publishing, rejected loads, a second writer, and reading only some segments or parts."""

import os
import re

import pytest
from kontora.runtime import release_copies, stage


def test_staged_copies_are_released(spark):
    with release_copies(spark):
        copy = stage(spark.range(5))
        path = copy.inputFiles()[0].removeprefix("file://")
        assert copy.count() == 5 and os.path.exists(path)
    assert not os.path.exists(path)
