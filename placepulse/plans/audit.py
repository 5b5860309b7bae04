"""The audit of service data before it enters the analyses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.operators import audit
from placepulse.operators.trust import once_each
from placepulse.session import scratch_dir
from placepulse.sources.tables import read_table, write_table


def audit_service_data(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Store each offending row's table, id and rule as ``data_offences``; return the counts for every rule.

    The source tables stay as they are.
    """
    tables = {name: read_table(spark, source_root, name) for name in audit.RULES}
    write_table(reduce(DataFrame.unionByName, [audit.offences(tables, name) for name in tables]), target_root, "data_offences")
    found = read_table(spark, target_root, "data_offences").groupBy("table_name", "rule").agg(F.count("*").alias("violations"))
    checked = reduce(DataFrame.unionByName, [
        once_each(t.select(t.columns[0]), t.columns[0]).agg(F.count(t.columns[0]).alias("checked")).select(
            F.lit(name).alias("table_name"), "checked")
        for name, t in tables.items()])
    rules = spark.createDataFrame(audit.rule_names(), "table_name string, rule string")
    return (rules.join(checked, "table_name").join(found, ["table_name", "rule"], "left")
            .select("table_name", "rule", "checked", F.coalesce("violations", F.lit(0).cast("long")).alias("violations")))


def service_data_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit_service_data(spark, root, scratch_dir(spark, "service_data_audit"))
