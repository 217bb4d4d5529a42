"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
pass, every node merges into the node with the smallest hash among itself and its neighbours. Each new
hash seed shrinks the graph by a constant factor regardless of its topology, so long chains need few
passes. The edges of a high-degree node are only ever aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from orderlake.sinks.scratch import Scratch

# With a fixed seed a star graph contracts in two passes, whereas reseeding would only halve it on each pass.
PASSES_PER_HASH = 3


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges ``(a, b)``, return each non-isolated ``node`` and its ``component``, identified by one member.

    Only the final result is stored in ``scratch``.
    """
    with Scratch(edges.sparkSession) as temp_scratch:
        edges = temp_scratch.keep(_normalize_edges(edges))
        mappings = []
        while not edges.isEmpty():
            mappings.append(
                temp_scratch.keep(
                    _choose_representatives(
                        edges, seed=len(mappings) // PASSES_PER_HASH
                    )
                )
            )
            edges = temp_scratch.keep(
                _normalize_edges(_contract_edges(edges, mappings[-1]))
            )
        components = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            final_labels = components.toDF("component", "final")
            components = mapping.join(final_labels, "component", "left").select(
                "node", coalesce("final", "component").alias("component")
            )
        return scratch.keep(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("id"))
        for column in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a", "left")
        .join(mapping.toDF("b", "new_b"), "b", "left")
        .select(col("new_a").alias("a"), col("new_b").alias("b"))
    )
