import pytest

from playframe.session import ship_library
from tests.support import settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use three partitions and disable AQE coalescing so that even small inputs are shuffled across tasks."""
    ship_library(spark.sparkContext)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, {**shuffle_conf, "spark.sql.leafNodeDefaultParallelism": 3}):
        yield
