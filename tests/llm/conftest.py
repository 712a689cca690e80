import os

import pytest

os.environ.setdefault("OMP_NUM_THREADS", "1")

SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from texts; the extra column ``size`` clashes with names the operators use."""

    def build(texts, sources=("b", "a", None)):
        rows = [(i, t, "en", sources[i % len(sources)], "extra") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build
