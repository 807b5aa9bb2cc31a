"""Physical plans: filters reach the scan, reads are pruned, everything stays in the JVM."""

import inspect

import pytest

from pingsmith.plans import queries as Q
from tests.conftest import data_dir

BATCH = [n for n, f in inspect.getmembers(Q, inspect.isfunction) if f.__module__ == Q.__name__ and not n.startswith("_")]


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_enrolment_scan_is_filtered_and_pruned(spark):
    plan = plan_text(Q.enrolments_daily(spark, data_dir("sf0.01")))
    assert "EqualTo(docType,testpilot)" in plan and "EqualTo(appName,Firefox)" in plan
    assert "EqualTo(payload.test,@testpilot-addon)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("documentId" not in line and "partnerSession" not in line for line in scan)


def test_partitioned_store_prunes_and_gives_the_same_rows(spark, tmp_root):
    from pingsmith.sources.pings import PARTITION_COLUMNS
    from pingsmith.sources.study import StudyData
    from tests.compare import diff

    flat = StudyData(spark, data_dir("sf0.01"))
    store = f"{tmp_root}/pings"
    spark.read.parquet(f"{data_dir('sf0.01')}/pings.parquet").write.partitionBy(*PARTITION_COLUMNS).parquet(store)
    parted = StudyData(spark, data_dir("sf0.01"), pings=store)
    day = "20240601"
    rows = parted.enrolment_rows(day)
    plan = plan_text(rows)
    assert "PartitionFilters: [" in plan and "docType" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert not diff(rows.collect(), flat.enrolment_rows(day).collect())
    assert not diff(parted.profile().collect(), flat.profile().collect())


def test_profile_reuses_the_event_side_exchanges(spark):
    from pingsmith.sources.study import StudyData

    profile = StudyData(spark, data_dir("sf0.01")).profile()
    profile.collect()
    assert "Reused" in plan_text(profile)


def test_profile_reads_the_usage_table_once(spark):
    plan = plan_text(Q.usage_client_day(spark, data_dir("sf0.001")))
    assert plan.count("main_summary.parquet") == 1
