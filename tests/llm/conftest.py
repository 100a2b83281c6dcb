from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from reelwise.sources.folders import ScratchStorage
from tests.support import physical_plan


@pytest.fixture
def without_python(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail the test if an intermediate table's plan needs Python workers or an all-pairs join."""
    plans, original_store = [], ScratchStorage.store

    def spy_store(scratch: ScratchStorage, df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchStorage, "store", spy_store)
    yield
    assert plans
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
