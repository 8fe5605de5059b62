import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from talentflow.session import local_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="talentflow-tests-")
    s = local_session("talentflow-tests", cores=4, checkpoint_dir=out + "/checkpoints")
    s.conf.set("spark.sql.shuffle.partitions", "8")
    s.conf.set("spark.talentflow.outputDir", out + "/out")
    yield s


@pytest.fixture()
def out_dir(spark):
    d = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.talentflow.outputDir").rsplit("/", 1)[0])
    return d
