import os

import pytest

from brimwatch.llm import corpus
from brimwatch.operators import skew
from brimwatch.policy import Policy
from tests.support import settings


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the directory of a realistic corpus of 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-data code paths: disable broadcast joins and treat keys with a few dozen rows as skewed."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(corpus, "_WIDE_ROWS", Policy(max_group_rows=30))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
