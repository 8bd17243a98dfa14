import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from marketlake.session import build_session
    scratch = tmp_path_factory.mktemp("spark")
    s = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": str(scratch / "ckpt"), "spark.sql.warehouse.dir": str(scratch / "wh")})
    yield s
