"""Connected components of a graph by hooking and pointer jumping."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.sources.store import new_output_dir, write_table


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with over any number of edges.

    ``nodes`` has ``node``; ``edges`` has ``a`` and ``b``, each link in both
    directions. Each round takes the smallest component among the neighbours and
    then follows it one step further, so that distances double. Rounds are stored,
    which keeps plans short and lets a lost executor repeat its own tasks only.
    """
    spark, base = nodes.sparkSession, new_output_dir(nodes.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(base, name)
        write_table(df, path)
        return spark.read.schema(df.schema).parquet(path)

    edges = stored(edges.select("a", "b"), "edges")
    found = stored(nodes.select("node", F.col("node").alias("component"), F.lit(True).alias("changed")), "0")
    step = 0
    while not found.where("changed").isEmpty():
        step += 1
        near = edges.join(found.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        hooked = found.join(near, "node", "left").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        heads = hooked.select(F.col("node").alias("component"), F.col("component").alias("head"))
        found = stored(hooked.join(heads, "component").select("node", F.col("head").alias("component"), (F.col("head") < F.col("old")).alias("changed")), str(step))
    return found.drop("changed")
