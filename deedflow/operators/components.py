"""Connected components of nodes linked through shared values, as Spark jobs.

Two nodes are connected when they share a ``via`` value (an owner key shared
by two parcels, a name key shared by two spellings), or through a chain of
such links.  Each component is labelled by its smallest node.

A round finds the smallest label around each node (node -> via -> node), gives
it both to the node and to the node its old label names, and then lets every
node take the label of its label.  Whole label trees merge per round, so the
rounds grow with the logarithm of a chain's length.  Each round's labels are
written to the run folder, so lineage stays short and a lost executor only
repeats one round.  A ``via`` or label shared by very many nodes is reduced by
partial ``min`` aggregates.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .loads import write


def link_components(links: DataFrame, out_dir: str) -> DataFrame:
    """(node, label) for every node of ``links(node, via)``; label = smallest node of its component.

    Links with a null on either side are ignored; no links give no rows.
    """
    links = write(links.select("node", "via").where(F.col("node").isNotNull() & F.col("via").isNotNull()).distinct(),
                  f"{out_dir}/links")
    first = links.groupBy("via").agg(F.min("node").alias("label"))
    labels = write(links.join(first, "via").groupBy("node").agg(F.min("label").alias("label")), f"{out_dir}/labels_0")
    for i in count(1):
        around = links.join(labels, "node").groupBy("via").agg(F.min("label").alias("near"))
        near = links.join(around, "via").groupBy("node").agg(F.min("near").alias("near"))
        seen = labels.join(near, "node")
        hooked = seen.groupBy(F.col("label").alias("node")).agg(F.min("near").alias("hook"))
        stepped = seen.join(hooked, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near", F.coalesce("hook", "near")).alias("label")
        )
        stepped = write(stepped, f"{out_dir}/stepped_{i}")
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("up"))
        labels = write(
            stepped.join(parent, "label", "left").select(
                "node", F.least("label", "up").alias("label"), (F.least("label", "up") != F.col("old")).alias("changed")),
            f"{out_dir}/labels_{i}",
        )
        settled = labels.where("changed").isEmpty()
        labels = labels.drop("changed")
        if settled:
            return labels
