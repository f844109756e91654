"""Id generation against a brute-force numbering, and the NULL ordering of one-row-per-key."""

from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from loomstar.operators.keys import assign_ids, max_id
from loomstar.operators.merge import one_row_per_key


def test_assign_ids_equals_a_global_row_number(spark):
    # Keys with mixed scripts, case, trailing spaces and empty strings, made up for the test.
    names = ["b", "a", "A", "a ", "", "Ж", "я", "z", "ё", "Zed"] * 31
    rows = [(f"{n}{i % 7}", f"m{i}@example.test") for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "name string, email string").distinct()
    got = assign_ids(df, ["name", "email"], "id", 41)
    want = df.withColumn("id", 41 + F.row_number().over(Window.orderBy("name", "email")))
    assert sorted(map(tuple, got.select("name", "email", "id").collect())) == sorted(
        map(tuple, want.select("name", "email", "id").collect())
    )


def test_assign_ids_on_empty_input_and_max_id_of_empty_table(spark):
    empty = spark.createDataFrame([], "k string")
    assert assign_ids(empty, ["k"], "id", 5).count() == 0
    assert max_id(spark.createDataFrame([], "id bigint"), "id") == 0


def test_one_row_per_key_takes_the_greatest_values_nulls_last(spark):
    rows = [
        ("k1", None, date(2000, 1, 1)),
        ("k1", "b", None),
        ("k1", "b", date(1999, 1, 1)),
        ("k1", "a", date(2020, 1, 1)),
        ("k2", None, None),
        ("k2", None, date(2001, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k string, address string, birthday date")
    got = {r.k: (r.address, r.birthday) for r in one_row_per_key(df, ["k"], ["address", "birthday"]).collect()}
    assert got == {"k1": ("b", date(1999, 1, 1)), "k2": (None, date(2001, 1, 1))}


def test_numbering_shuffles_each_row_once(spark):
    df = spark.range(100).select(F.concat(F.lit("k"), "id").alias("k"))
    plan = assign_ids(df, ["k"], "id", 0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") == 1  # that over the bucket sizes
