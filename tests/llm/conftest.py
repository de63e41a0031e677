import pytest

from hazecast.session import SHUFFLE_PARTITIONS, configured


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Reduce parallelism, since a few partitions are enough to exercise shuffles on tiny tables."""
    with configured(
        spark, {SHUFFLE_PARTITIONS: "3", "spark.sql.leafNodeDefaultParallelism": "2"}
    ):
        yield
