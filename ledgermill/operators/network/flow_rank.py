"""PageRank over the payment network, weighted by amount."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    stack,
    when,
)

from ledgermill.functions.columns import coalesce_zero
from ledgermill.functions.rules import (
    has_positive_amount,
    is_confirmed,
    has_distinct_addresses,
)
from ledgermill.plans.joins import LookupJoiner, lookup_join
from ledgermill.plans.staging import StagedFrame, stage, stage_as_table

_STEPS_PER_CHECKPOINT = 6
_BYTES_PER_SCORE = 24


def compute_flow_rank(
    transactions: DataFrame, damping: float = 0.85, max_error: float = 0.005
) -> DataFrame:
    """Return each address's PageRank ``score``, normalized to sum to 1, and its number of distinct ``payers``.

    A sender distributes its score in proportion to the amounts it paid. A dangling node (no outgoing payments)
    distributes its score uniformly, which only rescales the solution. The iteration therefore runs on senders only,
    with unnormalized scores, and one final step propagates them to the other addresses. If a sender has flows with
    infinite amounts, its score is split equally among them.

    The iteration stops when no score's estimated remaining relative error exceeds ``max_error``. The estimate assumes
    that the latest change decays by a factor of ``damping`` per step, the worst-case asymptotic convergence rate.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    is_edge = is_confirmed() & has_distinct_addresses() & has_positive_amount()
    flows = stage(
        transactions.filter(is_edge)
        .groupBy("from_address", "to_address")
        .agg(F.sum("amount_usd").alias("amount"))
    ).frame
    addresses = _index_addresses(flows)
    transitions = _build_transition_matrix(flows, addresses, damping)

    def propagate_scores(edge_joiner: LookupJoiner, scores: DataFrame) -> DataFrame:
        return (
            edge_joiner.join_sized(
                scores.select("id", "score"), addresses.row_count * _BYTES_PER_SCORE
            )
            .groupBy(col("receiver").alias("id"))
            .agg(
                (1 + coalesce_zero(F.sum(col("score") * col("share")))).alias("score"),
                F.max(when(isnull("share"), col("score"))).alias("previous"),
            )
        )

    sender_edge_joiner = LookupJoiner(transitions.filter("to_sender"), ["id"])
    scores, max_change = addresses.frame.select("id", lit(1.0).alias("score")), inf
    while max_change * damping / (1 - damping) > max_error:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = propagate_scores(sender_edge_joiner, scores)
        staged = stage(
            scores, change=coalesce_zero(F.max(1 - col("previous") / col("score")))
        )
        scores, max_change = staged.frame, staged.metrics["change"]

    all_scores = stage(
        propagate_scores(LookupJoiner(transitions, ["id"]), scores),
        total=F.sum("score"),
    )
    return addresses.frame.join(all_scores.frame, "id").select(
        "address", (col("score") / all_scores.metrics["total"]).alias("score"), "payers"
    )


def _index_addresses(flows: DataFrame) -> StagedFrame:
    """Assign each address a numeric ``id`` to shrink every iteration's shuffle. The checkpoint keeps the IDs stable."""
    endpoints = stack(
        lit(2), "from_address", "amount", lit(0), "to_address", lit(None), lit(1)
    )
    return stage(
        flows.select(endpoints.alias("address", "paid", "payers"))
        .groupBy("address")
        .agg(
            F.sum("paid").alias("paid"),
            count_if(col("paid") == inf).alias("infinite_flows"),
            F.sum("payers").alias("payers"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _build_transition_matrix(
    flows: DataFrame, addresses: StagedFrame, damping: float
) -> DataFrame:
    """Return edges from ``id`` to ``receiver`` with their damped weight (``share``) and whether the receiver is a sender.

    Every sender also has a self-loop with a null share. It keeps senders with no incoming edges in the result and
    carries the previous score forward, which avoids a second join per iteration.
    """
    is_sender = isnotnull("paid")
    share = when(col("amount") == inf, 1 / col("infinite_flows")).otherwise(
        col("amount") / col("paid")
    )
    weighted_flows = lookup_join(
        flows.withColumnRenamed("from_address", "address"), addresses, ["address"]
    ).select(
        col("id").alias("sender"),
        col("to_address").alias("address"),
        (damping * share).alias("share"),
    )
    edges = lookup_join(weighted_flows, addresses, ["address"]).select(
        "sender", "id", "share", is_sender
    )
    self_loops = addresses.frame.filter(is_sender).select(
        "id", "id", lit(None), is_sender
    )
    return stage_as_table(
        edges.union(self_loops).toDF("id", "receiver", "share", "to_sender")
    ).frame
