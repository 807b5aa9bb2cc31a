"""What filters remove in every order, against SQL and against applying them one by one."""

from itertools import permutations
from pathlib import Path

import duckdb
import pytest

from pingsmith.llm import filter_audit as A
from tests.compare import diff
from tests.conftest import data_dir

SQL = Path(A.__file__).with_name("filter_interactions.sql").read_text()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_equals_sql(spark, table_set):
    base = data_dir(table_set)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    problem = diff(A.filter_interactions(spark, base).collect(), con.execute(SQL).fetchall())
    assert not problem, problem


def test_other_filters_applied_one_by_one(spark):
    fails = {"X": {1, 2, 3}, "Y": {3, 4}, "Z": set()}
    documents = spark.createDataFrame([(i, "p" if i < 4 else "q") for i in (1, 2, 3, 4, 5, 5)], "document long, part string")
    tables = {name: spark.createDataFrame([(i,) for i in ids], "document long") for name, ids in fails.items()}
    labels = spark.createDataFrame([(3, 1, 0), (3, None, 1), (4, 0, 1)], "doc_id long, quality int, toxic int")
    documents = documents.selectExpr("struct(document AS id) AS document", "part")
    tables = {name: t.selectExpr("struct(document AS id) AS document") for name, t in tables.items()}
    got = {(r.part, r.filter_order, r.step): r for r in A.audit_filters(documents, tables, labels).collect()}
    assert len(got) == 2 * 6 * 3
    for part, ids in (("p", [1, 2, 3]), ("q", [4, 5, 5])):
        removed_by = dict.fromkeys(fails, 0)
        for order in permutations(fails):
            left = ids
            for step, name in enumerate(order, 1):
                row, gone = got[part, "".join(order), step], [i for i in left if i in fails[name]]
                left = [i for i in left if i not in fails[name]]
                removed_by[name] += len(gone)
                assert (row.kept, row.removed) == (len(left), len(gone))
                assert row.redundant == len([i for i in ids if i in fails[name]]) - len(gone)
                assert row.unique_fails == len([i for i in ids if [n for n in fails if i in fails[n]] == [name]])
                assert (row.good_lost, row.toxic_lost) == (gone.count(3), gone.count(3) + gone.count(4))
        assert all(got[part, o, s].shapley == removed_by[o[s - 1]] for p, o, s in got if p == part)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "same", None), (2, "same", None), (2, "other", None), (None, "same", None), (3, None, None), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    _, failures = A.failure_tables(docs)
    assert sorted(r.document.id for r in failures["E"].collect()) == [2, 4]
    assert failures["A"].count() == 6 and failures["D"].count() == 0
    documents, failures = A.failure_tables(docs.limit(0))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert A.audit_filters(documents, failures, labels).count() == 0
