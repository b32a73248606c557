"""A lasting store: later runs apply only new data, and the result equals ingesting everything at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from patchwise.operators import nvd
from patchwise.params import Params
from patchwise.plans import jobs
from patchwise.plans.incremental import IngestStore
from patchwise.session import new_location
from patchwise.sources.tables import read_table
from tests.compare import diff
from tests.conftest import data_dir


def test_two_runs_equal_one_ingest_and_a_third_does_nothing(spark):
    root, folder = data_dir("sf0.001"), new_location(spark, "test-store")
    # The second run gets the feed that landed last, and all that came after it.
    cut = read_table(spark, root, "nvd_records").agg(F.max("landed_at")).first()[0]
    units = jobs.incremental_refresh(spark, root, folder, Params(changes_since=cut)).collect()
    assert {(u.source, u.run) for u in units} >= {("nvd", 1), ("nvd", 2), ("epss", 1), ("epss", 2), ("kev", 2)}
    assert all((u.landed_at < cut) == (u.run == 1) for u in units)
    assert len({(u.source, u.unit, u.landed_at) for u in units}) == len(units)

    # Another session finds the store by its folder alone.
    later = jobs.Workspace(spark, root, Params(store=folder))
    assert not diff(later.nvd_store.select(*nvd.STORE_COLUMNS).collect(), jobs.nvd_ingest(spark, root).collect())
    assert not diff(later.epss_store.collect(), jobs.epss_ingest(spark, root).collect())
    assert not diff(later.kev_catalog.collect(), jobs.kev_ingest(spark, root).collect())
    assert IngestStore(spark, folder).units().count() == len(units)
