import pytest

from millrace.llm import frames


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(autouse=True)
def short_portions(monkeypatch):
    """Cap batches at eight rows so small inputs exercise the same batch slicing as large ones."""
    monkeypatch.setattr(frames, "ROW_OVERHEAD_BYTES", frames.BATCH_BYTES // 8)
