from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture
def make(spark):
    """Documents with a column more, named like an output of some operators."""
    return lambda rows: spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
