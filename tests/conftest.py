import os
import sys
from pathlib import Path

import pytest

os.environ.setdefault("TZ", "UTC")
ROOT = str(Path(__file__).resolve().parents[1])
sys.path.insert(0, ROOT)
# Python workers start with the environment, not with this process's search path.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

from transitlake.session import build_session

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return str(DATA_ROOT / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return str(DATA_ROOT / "odd")
