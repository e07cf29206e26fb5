"""Connected components of a bipartite name–number graph, by label propagation.

Every edge links a name to a number. Each node's label is the smallest number
reachable from it. Labels flow name → number → name in rounds of two joins
and two minimum aggregates, with a pointer jump (a name takes the label of
its label's number), until no name's label changes; the number of rounds
grows with the logarithm of the graph's diameter, not with its size. Each round's labels
are checkpointed to the shared checkpoint folder, so lineage stays one round
deep and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.session import ensure_checkpoint_dir


def min_number_components(
    edges: DataFrame, name: str = "name", number: str = "number"
) -> DataFrame:
    """``name, label``: for every name with an edge, the least number in its component.

    Rounds continue until no name's label changes. A round moves labels two
    edges (name to number to name) and then lets each name take the label of
    its label's number (pointer jumping), so the distance a label has
    travelled roughly doubles each round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(name).alias("n"), F.col(number).alias("k")).distinct().checkpoint()
    labels = e.groupBy("n").agg(F.min("k").alias("label")).checkpoint()
    while True:
        by_number = e.join(labels, "n").groupBy("k").agg(F.min("label").alias("label"))
        step = e.join(by_number, "k").groupBy("n").agg(F.min("label").alias("label"))
        jumps = by_number.select(F.col("k").alias("label"), F.col("label").alias("_jump"))
        nxt = (
            step.join(jumps, "label", "left")
            .select("n", F.least("label", F.coalesce("_jump", "label")).alias("label"))
            .checkpoint()
        )
        changed = (
            nxt.alias("a")
            .join(labels.alias("b"), "n")
            .where(F.col("a.label") != F.col("b.label"))
            .limit(1)
            .count()
        )
        labels = nxt
        if changed == 0:
            return labels.select(F.col("n").alias(name), "label")
