"""Vulnerability prioritisation on Spark.

The package turns landed vulnerability feeds (records, exploit scores, the
known-exploited catalog, package advisories and system inventories) into a
ranked, explained patching order, a point-in-time backtest of ranking
strategies, and per-system findings and alerts. Every job is a DataFrame
transformation, so Catalyst plans it and Spark distributes it.
"""

from patchwise.params import Params

__all__ = ["Params"]
