"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.joins import LookupTable
from tillhouse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the edges (a, b). The component id is an arbitrary member node.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours. Reseeding the hash
    each time shrinks any graph by a constant factor, so even a chain takes O(log n) iterations (Łącki,
    Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    edges = materialize(edges.select("a", "b"))
    contractions: list[LookupTable] = []
    while not contractions or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        min_hash_node = expr(
            f"min(struct(xxhash64(neighbour, {len(contractions)}), neighbour)).neighbour AS component"
        )
        contraction = LookupTable(
            neighbours.groupBy("node").agg(min_hash_node), ["node"]
        )
        contractions.append(contraction)

        source_mapped = contraction.join(edges.selectExpr("a AS node", "b")).selectExpr(
            "component AS a", "b AS node"
        )
        contracted = contraction.join(source_mapped).selectExpr(
            "least(a, component) AS a", "greatest(a, component) AS b"
        )
        edges = materialize(contracted.filter("a <> b").distinct())

    # Propagate component ids back from the most contracted graph to the original nodes.
    components = contractions.pop().table
    for contraction in reversed(contractions):
        members = contraction.table.selectExpr("node AS member", "component AS node")
        resolved = LookupTable(components, ["node"]).join(members, "left")
        components = resolved.selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        )
    return components
