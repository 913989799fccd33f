"""Shared fixture: one local Spark session for the whole test run."""

from __future__ import annotations

import pytest

from turnstile.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="turnstile-tests", master="local[*]", shuffle_partitions=8)
    yield session
    session.stop()
