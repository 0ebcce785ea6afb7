"""Classify hosts by running personalised PageRank on the link graph and on its reverse.

- *Trust* propagates forward from trusted seeds (TrustRank; Gyöngyi et al., VLDB 2004).
- *Distrust* propagates backward from blocked seeds, split among each host's in-links (Anti-TrustRank;
  Krishnan and Raj, AIRWeb 2006).
- *Exposure* propagates like distrust, but is normalised by the source's out-degree instead of the target's in-degree.
  It measures how much of a host's outgoing links lead to blocked hosts, and is not diluted as a link farm grows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from ledgermill.functions.columns import alias_columns, coalesce_zero
from ledgermill.plans.joins import LookupJoiner
from ledgermill.plans.staging import StagedFrame, stage_as_table

ALLOW = "allow"
BLOCK = "block"
SUSPECT = "suspect"
SCORE_COLUMNS = ("trust", "distrust", "exposure")

_STATE_COLUMNS = (*SCORE_COLUMNS, *(f"new_{name}" for name in SCORE_COLUMNS))
# Mass in a cycle of length 2, 3, 4 or 6 returns to its starting host after this many steps.
_MAX_STEPS_PER_STAGE = 12
_SCORE_ROW_BYTES = 48


@dataclass(frozen=True)
class Propagation:
    """Parameters for score propagation and host classification.

    Each seed starts with a mass of 1, or ``suspicion`` for a suspect, regardless of the number of seeds. A host
    forwards the fraction ``damping`` of its incoming mass and adds the rest to its score, until no score can grow by
    more than ``max_error``. A host is blocked if its exposure is at least ``min_exposure`` and its distrust exceeds its
    trust. With the defaults, one link in twelve pointing directly at a blocked seed is enough.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_exposure: float = 0.01
    suspicion: float = 0.1

    def __post_init__(self) -> None:
        if not (0 < self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Propagation needs a damping between 0 and 1 and a positive tolerance"
            )

    @property
    def max_error(self) -> float:
        """The convergence threshold: ``tolerance``, scaled by ``min_exposure`` if that is strictly between 0 and 1."""
        return self.tolerance * (self.min_exposure if 0 < self.min_exposure < 1 else 1)


def classify_hosts(
    links: DataFrame, seeds: DataFrame, config: Propagation = Propagation()
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust``, ``exposure`` and ``verdict`` for every host reachable from a seed.

    ``links`` has ``source`` and ``target``; links are deduplicated, and self-links and nulls are dropped. ``seeds`` has
    ``host`` and ``seed``. The labels ``block`` and ``allow`` set the verdict directly, and take precedence in that
    order if a host has several. A ``suspect`` is classified by its scores, so enough trust gets it allowed. Other
    labels and nulls are ignored.
    """
    edges = stage_as_table(
        links.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    ).frame
    hosts = _build_host_table(edges, seeds)
    scores = _propagate(edges, hosts, config).join(
        hosts.frame.select("host", "seed"), "host"
    )
    is_distrusted = (col("exposure") >= config.min_exposure) & (
        col("distrust") > col("trust")
    )
    verdict = (
        when(col("seed").isin(ALLOW, BLOCK), col("seed"))
        .when(is_distrusted, BLOCK)
        .otherwise(ALLOW)
    )
    return scores.select("host", *SCORE_COLUMNS, verdict.alias("verdict"))


def _build_host_table(edges: DataFrame, seeds: DataFrame) -> StagedFrame:
    """Stage one row per ``host`` with its ``seed`` label, out-degree and in-degree."""
    endpoints = stack(
        lit(2), "source", lit("links_out"), "target", lit("links_in")
    ).alias("host", "role")
    roles_df = edges.select(endpoints).union(seeds.select("host", "seed").dropna())
    role_counts = {
        role: count_if(col("role") == role)
        for role in (BLOCK, ALLOW, SUSPECT, "links_out", "links_in")
    }
    seed_label = coalesce(
        *(when(col(role) > 0, role) for role in (BLOCK, ALLOW, SUSPECT))
    )
    hosts_df = (
        roles_df.groupBy("host")
        .agg(*alias_columns(role_counts))
        .select("host", seed_label.alias("seed"), "links_out", "links_in")
    )
    return stage_as_table(hosts_df, links=F.sum("links_out"))


def _build_transition_weights(edges: DataFrame, hosts: StagedFrame) -> DataFrame:
    """Return each score's transition weight from ``host`` to ``next``.

    Every host also gets a zero-weight self-loop that carries its scores forward, so each step needs only one join.
    """
    for endpoint, degree_col in (("source", "links_out"), ("target", "links_in")):
        degrees = hosts.frame.select(col("host").alias(endpoint), degree_col)
        edges = LookupJoiner(edges, [endpoint]).join_sized(degrees, hosts.size_bytes())
    zero = lit(0.0)
    out_weight = 1 / col("links_out")
    in_weight = 1 / col("links_in")
    forward = ("source", "target", out_weight, zero, zero)
    backward = ("target", "source", zero, in_weight, out_weight)
    self_loops = hosts.frame.select("host", "host", zero, zero, zero)
    transitions = edges.select(stack(lit(2), *forward, *backward)).union(self_loops)
    return stage_as_table(
        transitions.toDF("host", "next", *(f"{name}_share" for name in SCORE_COLUMNS))
    ).frame


def _propagate(edges: DataFrame, hosts: StagedFrame, config: Propagation) -> DataFrame:
    """Sum the power series in one state table of each reached host's scores and residuals (its latest incoming mass).

    The remaining error in trust and distrust is bounded by the sum of the residuals, even if all mass flows to one
    host, and in exposure by the largest residual. The state is staged after a few steps at first, since sparse graphs
    converge quickly, and later every twelve steps. The series is extrapolated each time the state is staged.
    """
    damping = config.damping
    blocked_mass = (
        when(col("seed") == BLOCK, 1.0)
        .when(col("seed") == SUSPECT, config.suspicion)
        .otherwise(0.0)
    )
    initial_mass = dict(
        zip(
            SCORE_COLUMNS,
            ((col("seed") == ALLOW).cast("double"), blocked_mass, blocked_mass),
        )
    )
    scores = hosts.frame.filter(isnotnull("seed")).select(
        "host",
        *alias_columns({f"new_{name}": mass for name, mass in initial_mass.items()}),
        *alias_columns(
            {name: (1 - damping) * mass for name, mass in initial_mass.items()}
        ),
    )
    if not hosts.metrics["links"]:
        return scores

    residuals = {
        name: damping * F.sum(col(f"new_{name}") * col(f"{name}_share"))
        for name in SCORE_COLUMNS
    }
    accumulated = {
        name: coalesce_zero(F.sum(when(col("host") == col("next"), col(name))))
        for name in SCORE_COLUMNS
    }
    update_exprs = [
        *alias_columns(
            {f"new_{name}": residual for name, residual in residuals.items()}
        ),
        *alias_columns(
            {
                name: accumulated[name] + (1 - damping) * residual
                for name, residual in residuals.items()
            }
        ),
    ]
    is_reached = greatest(*map(F.abs, _STATE_COLUMNS)) > 0
    transitions = LookupJoiner(_build_transition_weights(edges, hosts), ["host"])
    max_state_bytes = hosts.size_bytes() + hosts.row_count * _SCORE_ROW_BYTES
    steps_per_stage = 3
    while True:
        previous_scores = scores
        for _ in range(steps_per_stage):
            scores = (
                transitions.join_sized(scores, max_state_bytes)
                .groupBy("next")
                .agg(*update_exprs)
                .withColumnRenamed("next", "host")
            )
            scores = scores.filter(is_reached)
        scores, error_bound = _extrapolate_state(previous_scores, scores)
        if error_bound <= config.max_error:
            return scores.withColumns(
                {name: greatest(name, lit(0.0)) for name in SCORE_COLUMNS}
            )
        steps_per_stage = min(2 * steps_per_stage, _MAX_STEPS_PER_STAGE)


def _extrapolate_state(earlier: DataFrame, later: DataFrame) -> tuple[DataFrame, float]:
    """Stage ``later``, extrapolate along its change since ``earlier``, and return the new state and its error bound.

    Mass in graph cycles decays slowly, but by the same factor everywhere, so the tail of its series can be added in
    one step (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003). Any affine combination of two
    states converges to the same scores and obeys the same error bound, using absolute residuals. Each score takes the
    step size that minimises its sum of squared residuals, but only if that halves its error bound.
    """

    def delta(column: str) -> Column:
        return col(column) - coalesce_zero(f"earlier.{column}")

    def extrapolate(column: str, step_size: float) -> Column:
        return col(column) + step_size * delta(column)

    def optimal_step_size(residual_col: str) -> Column:
        return greatest(
            try_divide(
                -F.sum(col(residual_col) * delta(residual_col)),
                F.sum(delta(residual_col) ** 2),
            ),
            lit(0),
        )

    def error_bound(name: str, step_size: float) -> Column:
        return coalesce_zero(
            (F.max if name == "exposure" else F.sum)(
                F.abs(extrapolate(f"new_{name}", step_size))
            )
        )

    staged = stage_as_table(
        later.join(
            earlier.select("host", struct(*_STATE_COLUMNS).alias("earlier")),
            "host",
            "left",
        ),
        **{f"{name}_leap": optimal_step_size(f"new_{name}") for name in SCORE_COLUMNS},
        **{f"{name}_bound": error_bound(name, 0) for name in SCORE_COLUMNS},
    )
    step_sizes, bounds = (
        {name: staged.metrics[f"{name}_{metric}"] for name in SCORE_COLUMNS}
        for metric in ("leap", "bound")
    )
    extrapolated_columns = {}
    for name, new_bound in zip(
        SCORE_COLUMNS,
        staged.frame.agg(
            *(error_bound(name, step_sizes[name]) for name in SCORE_COLUMNS)
        ).first(),
    ):
        if new_bound < bounds[name] / 2:
            extrapolated_columns |= {
                column: extrapolate(column, step_sizes[name])
                for column in (name, f"new_{name}")
            }
            bounds[name] = new_bound
    return staged.frame.withColumns(extrapolated_columns).drop("earlier"), max(
        bounds.values()
    )
