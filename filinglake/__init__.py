"""Spark jobs for company filings, statements, prices, news and ratios."""

import sys

from pyspark import cloudpickle

from filinglake.functions.paths import Layout
from filinglake.operators.inference import BatchModel
from filinglake.operators.model_process import UnreadableInput
from filinglake.session import build_session
from filinglake.sources.lake import Lake

__all__ = ["BatchModel", "Lake", "Layout", "UnreadableInput", "build_session"]

# Pickle the few Python helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
