"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def as_if_large(as_if_large: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Extend the base fixture to force shuffle joins where operators would broadcast a table."""
    monkeypatch.setattr("playlore.llm.steps.MAX_BROADCAST_VALUES", -1)
