from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large(medium) -> str:
    return str(Path(medium).with_name("sf0.1"))
