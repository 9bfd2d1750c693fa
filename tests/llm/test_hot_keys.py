"""Data skew tests on synthetic text: a hot key covering a third of the rows must be split across tasks."""

import pytest
from pyspark.sql import functions as F

from kitstock.llm.line_dedup import drop_common_lines
from kitstock.llm.substring_dedup import remove_repeated_passages

# Lower the thresholds so that a few thousand rows trigger AQE skew join handling.
SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
ROWS = 6000


@pytest.mark.parametrize("operator", [drop_common_lines, remove_repeated_passages])
@pytest.mark.parametrize("hot_id", ["null", "3"])
def test_hot_key_is_split_across_tasks(spark, operator, hot_id):
    session = spark.newSession()
    for name, value in SMALL_CLUSTER_SETTINGS.items():
        session.conf.set(name, value)
    boilerplate = " ".join(f"word{i}" for i in range(20))
    docs = session.range(ROWS, numPartitions=8).select(
        F.expr(f"if(id % 3 = 0, {hot_id}, id) as doc_id"),
        F.concat(
            F.sha2(F.col("id").cast("string"), 512), F.lit(f"\n{boilerplate}")
        ).alias("text"),
    )
    cleaned = operator(docs)
    rows = cleaned.collect()
    assert len(rows) == ROWS
    assert sum(boilerplate in row.text for row in rows) == 1 + (
        ROWS // 3 if hot_id == "null" else 0
    )
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert any(
        "(skew=true) [doc_id" in line and "LeftOuter" in line
        for line in plan.splitlines()
    )
