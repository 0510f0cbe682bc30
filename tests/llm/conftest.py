from __future__ import annotations

import pytest

from encore.llm.queries import rank_file


@pytest.fixture(scope="session")
def ranks() -> str:
    return rank_file()
