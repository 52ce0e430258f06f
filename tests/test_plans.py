"""Plans stay inside the JVM and never pair rows blindly.

No row-at-a-time Python UDF, no cartesian product and no nested-loop join
appears in any job's physical plan; filters reach the Parquet scan.
"""

import inspect

import pytest

from booktrail import queries

SKIP = {"run_sales_load", "log_suite_failures", "client_entity_groups"}
NAMES = sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
               if f.__module__ == queries.__name__ and not n.startswith(("_", "default")) and n not in SKIP)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_pairing(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    from pyspark.sql import functions as F

    df = queries._t(spark, sf001).sale_facts.filter(F.col("country") == "PL").select("sales_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,PL)]" in plan
    assert "ReadSchema: struct<sales_id:string,country:string>" in plan


@pytest.mark.parametrize("name", ["validate_sales_suite", "quarantine_sales", "process_loads_in_order",
                                  "report_by_book_xml"])
def test_results_do_not_depend_on_partition_count(spark, sf001, name):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            rows = getattr(queries, name)(spark, sf001).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
        return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)

    assert run(1) == run(7)
