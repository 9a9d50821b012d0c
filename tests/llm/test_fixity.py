from pyspark.sql import functions as F

from variantlab.llm.fixity import audit

SCHEMA = "file string, offset bigint, record_id bigint, record binary"


def test_only_differing_records_are_named(spark):
    rows = [(f"f{i % 3}", 90_000 * (i // 3), i, b"record %d" % i) for i in range(300)]
    rows += [(None, 0, 900, b"x"), ("f0", None, 901, None), ("f1", 0, 1, b"record 1")]
    records = spark.createDataFrame(rows, SCHEMA)
    assert audit(records, records.repartition(5)).count() == 0
    changed = F.when(F.col("record_id").isin(7, 250, 901), F.encode(F.lit("other"), "utf-8")).otherwise(F.col("record"))
    extra = spark.createDataFrame([("f9", 5, 999, b"new"), ("f2", 5, 998, b"new")], SCHEMA)
    other = records.where("record_id not in (30, 900)").withColumn("record", changed).union(extra)
    found = {(r.record_id, r.status) for r in audit(records, other).collect()}
    assert found == {(7, "changed"), (250, "changed"), (901, "changed"), (30, "missing"), (900, "missing"), (999, "extra"), (998, "extra")}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([("f", 0, 1, b"a")], SCHEMA)
    assert audit(empty, empty).count() == 0
    assert [r.status for r in audit(one, empty).collect()] == ["missing"]
