"""Tests that the documented query list stays in sync with the code."""

import re
from pathlib import Path

from wickwork.plans.index import discover_queries


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = re.findall(r"^\| `(\w+)` \| [^|]+ \|$", text, flags=re.MULTILINE)
    assert sorted(documented) == sorted(discover_queries())
