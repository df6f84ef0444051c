"""Tables that jobs publish, and model calls that fail."""

import pytest
from pyspark.sql import functions as F

from homesift.operators.inference import complete_prompts
from homesift.sources.tables import replace_table


def test_a_table_keeps_its_contents_until_the_new_ones_are_complete(spark):
    name = replace_table(spark.range(3), "spark_catalog", "made_up", "numbers")
    before = spark.table(name)
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")),
                      "spark_catalog", "made_up", "numbers")
    assert spark.table(name).count() == 3
    replace_table(spark.range(7), "spark_catalog", "made_up", "numbers")
    assert (spark.table(name).count(), before.count()) == (7, 3)
    replace_table(spark.table(name).select(F.col("id").cast("string").alias("text")), "spark_catalog", "made_up", "numbers")
    assert spark.table(name).columns == ["text"] and spark.table(name).count() == 7


class PickyClient:
    """Made up for the test: fails on every batch that holds prompt 2."""

    def complete(self, batch, max_tokens):
        if "2" in set(batch["prompt"]):
            raise ValueError("no answer to 2")
        return [p * 2 for p in batch["prompt"]]


def test_a_failed_call_costs_only_its_own_prompt(spark):
    prompts = spark.range(5).select(F.col("id").alias("request_id"), F.col("id").cast("string").alias("prompt")).coalesce(1)
    got = {r.request_id: (r.reply, r.error) for r in complete_prompts(prompts, PickyClient).collect()}
    assert got == {i: (f"{i}{i}", None) for i in (0, 1, 3, 4)} | {2: (None, "ValueError: no answer to 2")}
