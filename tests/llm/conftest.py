import pytest

from barhouse.llm import lookups
from barhouse.operators import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configure) -> None:
    """Run a test with the default broadcast joins, then with the shuffle joins used for a large corpus."""
    if request.param == "shuffled":
        monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
