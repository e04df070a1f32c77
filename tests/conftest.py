import os

import pytest

from limnoflow.session import build_session, ensure_checkpoint_dir


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(master="local[*]", shuffle_partitions=8, app_name="limnoflow-tests")
    ensure_checkpoint_dir(s, str(tmp_path_factory.mktemp("checkpoint")))
    yield s
    s.stop()
