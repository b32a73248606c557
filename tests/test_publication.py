"""Tables are published as a whole, and only when every check passes; damaged documents are refused."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from patchwise.params import Params
from patchwise.plans.publication import check_and_publish, published_folder
from patchwise.plans.workspace import workspace
from patchwise.sources.landed import read_kev_documents
from tests.conftest import data_dir


def test_a_failed_check_keeps_the_last_publication(spark):
    root = data_dir("sf0.001")
    ws = workspace(spark, root, Params(top_n=18))
    checks = {"finds nothing": lambda *_: spark.range(0), "finds two rows": lambda *_: spark.range(2)}
    before = published_folder(spark, root)
    held = {tuple(row) for row in check_and_publish(ws, checks).collect()}
    assert held == {("finds nothing", 0, False, False), ("finds two rows", 2, True, False)}
    assert published_folder(spark, root) == before

    del checks["finds two rows"]
    assert [row.published for row in check_and_publish(ws, checks).collect()] == [True]
    folder = published_folder(spark, root)
    assert folder != before
    assert spark.read.parquet(f"{folder}/cve_priorities").count() == ws.priorities.count()
    assert spark.read.json(f"{folder}/json/status").count() == 1


# Deliberately damaged catalogs, made up for the test: another count, cut off, and without entries.
@pytest.mark.parametrize(
    "text",
    [
        '{"catalogVersion": "1", "count": 2, "vulnerabilities": [{"cveID": "CVE-2024-10001"}]}',
        '{"catalogVersion": "1", "count": 1, "vulnerabilities": [{"cveID": "CVE-20',
        '{"catalogVersion": "1"}',
    ],
)
def test_damaged_catalogs_are_refused(spark, tmp_path, text):
    (tmp_path / "catalog.json").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_kev_documents(spark, str(tmp_path)).collect()
