import pytest

from kerbflow.operators.checkpoints import BROADCAST_LIMIT_SETTING


@pytest.fixture
def no_broadcasts(settings):
    """Disable broadcast joins to exercise the code path for large lookup tables."""
    settings(BROADCAST_LIMIT_SETTING, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
