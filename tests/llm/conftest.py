import pytest

from linkloom.llm import anchors, blocks, parcels


@pytest.fixture
def as_if_vast(monkeypatch):
    """Force the large-corpus code paths: multiple blocks, multi-stage shuffles, hot anchors."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(parcels, "MAX_FAN", 3)
    monkeypatch.setattr(anchors, "CROWDED", 12)
