from __future__ import annotations

import random

import pytest

from rollbook.llm.segmenter import Segmenter, load_segmenter


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def segmenter() -> Segmenter:
    return load_segmenter()
