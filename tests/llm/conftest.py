from __future__ import annotations

import pytest

from tests.support.tables import read_rows


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]


@pytest.fixture(params=["small_plans", "large_plans"])
def both_plans(request):
    """Run a test with broadcast joins, then with the shuffle and hot-key paths used at scale."""
    if request.param == "large_plans":
        request.getfixturevalue("large_scale_plans")
