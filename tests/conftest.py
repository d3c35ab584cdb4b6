from __future__ import annotations

import os
import tempfile

import pytest

from receiptlens.session import ensure_checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8)
    scratch = tempfile.mkdtemp(prefix="receiptlens-tests-")
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="receiptlens-out-")
