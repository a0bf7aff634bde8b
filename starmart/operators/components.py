"""Connected components of members linked by shared attribute values.

Members are nodes; two members are linked when they agree on any one of several link keys
(for plants: the same name, or the same city and country). Components are found by min-label
propagation: every member starts with its own label, and each round gives every member the
smallest label among the members sharing any of its link keys. A round is two aggregations
and joins per link key, the rounds stop when no label changes, and each round is checkpointed
so the plan does not grow with the number of rounds. No pair of members is ever emitted, so
a link key shared by many members costs one group, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import ensure_checkpoint_dir


def connected_components(
    nodes: DataFrame,
    node_key: Sequence[str],
    link_keys: Sequence[Sequence[str]],
    label_col: str,
    out: str = "component",
) -> DataFrame:
    """Adds ``out``: the smallest ``label_col`` value in each node's component, and
    ``component_size``: the number of nodes in it. ``node_key`` must be unique; nodes whose
    link key has a null are linked through the other keys only."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    key = list(node_key)
    cols = sorted({c for lk in link_keys for c in lk} | set(key))
    state = nodes.select(*cols, F.col(label_col).alias("_label")).checkpoint(eager=True)
    while True:
        best = state.select(*key, "_label")
        for lk in link_keys:
            lk = list(lk)
            complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in lk])
            group_min = state.where(complete).groupBy(*lk).agg(
                F.min("_label").alias("_m")
            )
            via = state.select(*key, *lk).join(group_min, lk, "inner").select(*key, F.col("_m").alias("_label"))
            best = best.unionByName(via)
        best = best.groupBy(*key).agg(F.min("_label").alias("_new"))
        nxt = state.join(best, key, "inner").checkpoint(eager=True)
        changed = nxt.where(F.col("_new") < F.col("_label")).limit(1).count()
        state = nxt.select(*cols, F.col("_new").alias("_label"))
        if changed == 0:
            break
    sizes = state.groupBy("_label").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(state.select(*key, "_label"), key, "inner").join(sizes, "_label").withColumnRenamed("_label", out)
