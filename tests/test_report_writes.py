"""How the rows of a refreshed report get their ids and to their months (customers are made up for the tests)."""

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from loomstar.plans import incremental, reports
from loomstar.schemas import F_ORDER
from tests.helpers import d, star, ts
from tests.test_golden_refresh import BATCH2, CRAFTSMEN, CUSTOMERS, PRODUCTS, T2

COLUMNS = ["id", "customer_id", "report_period", "customer_name"]
KEYS = ["customer_id", "report_period"]
TYPES = "customer_id bigint, report_period string, customer_name string"


def _upsert(spark, parts):
    prior = spark.createDataFrame([(7, 1, "2024-01", "Old"), (8, 2, "2024-01", "Kept"), (9, 1, "2024-02", "Kept")], f"id bigint, {TYPES}")
    fresh = spark.createDataFrame([(1, "2024-01", None), (3, "2024-01", "New"), (2, "2024-02", "New")], TYPES)
    return incremental.upsert_groups(prior, fresh, KEYS, COLUMNS, 9, parts)


def test_whole_rows_are_shuffled_once_to_their_month(spark):
    for parts in (1, 3):
        rows = _upsert(spark, parts)
        assert sorted(map(tuple, rows.collect())) == [
            (7, 1, "2024-01", None),
            (8, 2, "2024-01", "Kept"),
            (9, 1, "2024-02", "Kept"),
            (10, 2, "2024-02", "New"),
            (11, 3, "2024-01", "New"),
        ]
        assert "LeftAnti" not in rows._jdf.queryExecution().optimizedPlan().toString(), "old rows are not joined to the new ones"


def test_months_of_a_customer_are_written_by_one_task(spark):
    fresh = spark.createDataFrame([(c, f"2024-{m:02}", f"Name {c}") for m in range(1, 7) for c in range(20)], TYPES)
    prior = spark.createDataFrame([], f"id bigint, {TYPES}")
    rows = incremental.upsert_groups(prior, fresh, KEYS, COLUMNS, 0, 3).withColumn("task", F.spark_partition_id())
    tasks = rows.groupBy("customer_id").agg(F.collect_set("task").alias("tasks")).collect()
    assert all(len(row["tasks"]) == 1 for row in tasks)
    assert len({row["tasks"][0] for row in tasks}) == 3


def test_latest_load_counts_complete_orders_only(spark):
    unused = (3, "Eva Test", "Street 3", None, "eva@example.test", ts(2023, 1, 1))
    orphan = (9, 99, 1, 1, d("2022-01-03"), None, "created", ts(2023, 2, 1))
    assert incremental.latest_load(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH2)) == T2
    assert incremental.latest_load(star(spark, [*CUSTOMERS, unused], CRAFTSMEN, PRODUCTS, [*BATCH2, orphan])) == T2
    assert incremental.latest_load(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, [orphan])) is None


def test_changed_facts_are_found_in_one_pass(spark, tmp_path):
    facts = [
        (1, 1, 1, 1, d("2024-01-02"), None, "done", ts(2024, 1, 1)),
        (2, 1, 1, 2, d("2024-01-02"), None, "done", ts(2024, 1, 1)),
        (3, 1, 1, 1, d("2024-02-02"), None, "done", ts(2024, 3, 1)),
        (4, 1, 1, 2, d("2024-02-02"), None, "done", None),
        (5, 1, 1, None, d("2024-02-02"), None, "done", ts(2024, 1, 1)),
        (6, None, 1, 9, d("2024-02-02"), None, "done", ts(2024, 3, 1)),
    ]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in F_ORDER.fields)
    spark.createDataFrame(facts, schema).write.parquet(str(tmp_path / "facts"))
    people = [(n, f"Name {n}", None, None, f"{n}@example.test", ts(2024, n, 1)) for n in (1, 2)]
    given = star(spark, people, [], [], []).replace(f_order=spark.read.parquet(str(tmp_path / "facts")))
    found = incremental.changed_facts(given, ts(2024, 1, 15))
    assert sorted(row["order_id"] for row in found.collect()) == [2, 3, 6], "a fact without a load time never counts as changed"
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [order_id") == 1


def test_a_missing_amount_is_looked_for_in_the_parquet_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(DataFrame, "isEmpty", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or True)
    plans = []
    spark.createDataFrame([], reports.CUSTOMER.schema).write.parquet(str(tmp_path / "fresh"))
    incremental.refuse_missing_amounts(None, spark.read.parquet(str(tmp_path / "fresh")), reports.CUSTOMER)
    assert "PushedFilters: [Or(" in plans[0]
