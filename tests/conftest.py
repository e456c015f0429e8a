import os
import tempfile

import pytest

from roomwise.session import local_session


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="roomwise-test-")
    s = local_session(
        cores=8,
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
            "spark.roomwise.output.dir": os.path.join(work, "out"),
        },
    )
    s.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield s
    s.stop()
