import os

import pytest

from spoolway.llm.support.buckets import BLOCK_SIZE
from spoolway.llm.support.vectors import TILE_SIZE


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """A session that treats a few rows as a hot bucket and runs many small tasks and batches."""
    session = spark.newSession()
    session.conf.set(BLOCK_SIZE.key, 4)
    session.conf.set(TILE_SIZE.key, 16)
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def corpus_dir(test_data_dir):
    return f"{test_data_dir}/sf0.01"


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
