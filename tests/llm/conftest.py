import os

import pytest


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_dir):
    """The small tables, and a copy of them with nulls and repeated rows."""
    return os.path.join(data_dir, request.param)
