"""The command-line runner resolves jobs by import path."""

from __future__ import annotations

import pytest

from paddock.__main__ import resolve
from paddock.plans import analytics


def test_resolve_finds_jobs():
    assert resolve("plans.analytics.driver_standings") is analytics.driver_standings


@pytest.mark.parametrize("bad", ["driver_standings", "plans.analytics.nope"])
def test_resolve_rejects_unknown_jobs(bad):
    with pytest.raises(SystemExit):
        resolve(bad)
