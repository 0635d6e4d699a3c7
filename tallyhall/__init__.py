"""Compute daily-puzzle league standings from chat exports and live messages with Apache Spark."""

import sys

from pyspark import cloudpickle

from tallyhall.rules import Rules
from tallyhall.session import build_session
from tallyhall.sources.workspace import Workspace

__all__ = ["Rules", "Workspace", "build_session"]

# Pickle the few executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
