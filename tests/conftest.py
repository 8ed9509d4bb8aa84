import os

import pytest

from spoolway import settings
from spoolway.folders import Folder
from spoolway.session import build_session
from tests.helpers import Crash

# Low thresholds, so a few dozen rows count as a hot key and a few hundred bytes as a large file.
FINE_GRAINED_SETTINGS = {
    settings.SMALL_INPUT_BYTES: 0,
    settings.MIN_CHUNK_ROWS: 6,
    settings.MAX_CHUNK_ROWS: 20,
    settings.PIECE_BYTES: 61,
    settings.SPLIT_BYTES: 301,
    settings.WALK_ENTRIES: 4,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with many cores and few partitions for many small jobs. Failed tasks retry once to mimic a cluster."""
    options = {
        "spark.master": "local[8,2]",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session(local_cores=8, local_memory="6g", options=options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def fine_spark(spark):
    """A session that partitions small inputs the way a cluster partitions large ones."""
    session = spark.newSession()
    for setting, value in FINE_GRAINED_SETTINGS.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(scope="session")
def test_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def despite_crashes(monkeypatch):
    """Inject a crash after each table's first save, and return a runner that retries an action until it succeeds."""
    saved_tables, original_save = set(), Folder.save

    def save_and_crash_once(folder, name, *args):
        saved_df = original_save(folder, name, *args)
        if type(folder) is Folder and (folder.uri, name) not in saved_tables:
            saved_tables.add((folder.uri, name))
            raise Crash
        return saved_df

    def run_with_retries(action):
        while True:
            try:
                return action()
            except Crash:
                continue

    monkeypatch.setattr(Folder, "save", save_and_crash_once)
    return run_with_retries
