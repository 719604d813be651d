"""Chain resolution for graphs in which each node has at most one outgoing edge."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import materialize_with_metrics


def follow_chains(edges: DataFrame) -> DataFrame:
    """Return each ``src`` with its terminal node ``end`` and ``hops``, or nulls if it hits a cycle.

    Uses pointer jumping: each iteration extends every unresolved chain by the chain of the node it
    has reached, doubling its length. If any unresolved chain terminates, the part nearest its end
    resolves in the next iteration, so an iteration that resolves nothing leaves only cycles.
    """
    metric_exprs = {"rows": count("*"), "open": count_if("open")}
    initial = edges.selectExpr("src", "dst", "1L AS hops", "true AS open")
    current, metrics = materialize_with_metrics(initial, **metric_exprs)
    resolved = current.filter(~col("open"))
    while metrics["open"]:
        pending = current.filter("open")
        successors = resolved.union(pending).toDF(
            "dst", "next", "more_hops", "next_open"
        )
        joined = salted_join(
            pending,
            successors,
            ["dst"],
            "left",
            at_most=metrics["open"],
            may_broadcast=False,
        )
        extended = joined.select(
            "src",
            coalesce("next", "dst").alias("dst"),
            (col("hops") + coalesce("more_hops", lit(0))).alias("hops"),
            coalesce("next_open", lit(False)).alias("open"),
        )
        current, metrics = materialize_with_metrics(extended, **metric_exprs)
        resolved = resolved.union(current.filter(~col("open")))
        if metrics["open"] == metrics["rows"]:
            break
    chain_ends = resolved.select("src", col("dst").alias("end"), "hops")
    return chain_ends.unionByName(
        current.filter("open").select("src"), allowMissingColumns=True
    )
