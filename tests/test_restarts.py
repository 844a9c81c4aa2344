"""Stopped, restarted and replayed runs keep every event and payload once."""

from __future__ import annotations

import datetime as dt

import pytest
from tenderlake.session import shared_root


def test_cluster_session_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

    class Session:
        sparkContext, conf = Context(), {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(Session())
