"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a linear weight and a latent vector, and every pair of terms in a text adds the dot product of their
vectors to the log odds. This lets the model learn interactions, such as an insult and a group name that are toxic
together but harmless separately.

A text's score is the maximum over its passages, so benign text cannot dilute abusive content and unrelated words that
are far apart do not combine into a false positive.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from ledgermill.llm.batches import (
    build_list_array,
    sizes_to_offsets,
    stage_arrow_results,
    with_arrow_columns,
)
from ledgermill.llm.frames import text_or_empty
from ledgermill.llm.hashing import Terms
from ledgermill.plans.staging import StagedFrame, stage_as_table

# Word prefixes of these lengths are also used as features, so the model generalizes across inflections.
STEM_LENGTHS = (4, 6)
# A word or stem that recurs within this many terms adds a separate repetition feature, regardless of position or text
# length. A single occurrence is a weak signal, since a long text mentions almost anything in passing.
REPEAT_DISTANCE = 100
# Passage length in terms. Consecutive passages overlap by half.
PASSAGE_TERMS = 512
# Log-likelihood ratio that about one term in 200 reaches by chance.
_STRONG_EVIDENCE_THRESHOLD = 4.0
_HASH_BITS = 40
_BATCH_ROWS = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_examples`` caps the number of distinct training texts, which are stored at one bit per text and slot.

    ``own_slots`` are dedicated to the terms most associated with the label, and to the ``common_terms`` most frequent
    terms, which may matter only in interactions. All remaining terms with strong evidence for either class are hashed
    into ``shared_slots``. Every other term is hashed into ``pair_slots``, which have a latent vector but no linear
    weight, so any term can take part in an interaction.

    ``dropout`` masks a fraction of the examples' terms, so the model does not rely on several features co-occurring.
    """

    max_examples: int = 20_000
    own_slots: int = 2048
    shared_slots: int = 512
    common_terms: int = 128
    factors: int = 8
    steps: int = 1200
    learning_rate: float = 0.5
    weight_penalty: float = 2.0
    factor_penalty: float = 60.0
    dropout: float = 0.25
    seed: int = 0
    # Most hashes are even, so an odd modulus is needed to distribute them uniformly.
    pair_slots: int = 8191

    def __post_init__(self) -> None:
        if self.shared_slots < 2 or not 0 <= self.common_terms <= self.own_slots:
            raise ValueError(
                "There must be two shared slots at least, and a slot of its own for every common term"
            )
        if self.pair_slots < 1:
            raise ValueError("There must be one pair slot at least")


@dataclass(frozen=True)
class TermTable:
    """Lookup table from known term hashes (``terms``) to feature ``slots``, numbered contiguously from 0.

    All other terms are hashed into the ``pair_slots`` that follow.
    """

    terms: np.ndarray
    slots: np.ndarray
    pair_slots: int

    @property
    def width(self) -> int:
        return int(self.slots.max(initial=-1)) + 1 + self.pair_slots

    def presence(
        self, rows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map term hashes to slots and return the distinct (row, slot) pairs as two arrays."""
        term_indices = (
            pc.index_in(pa.array(hashes), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        known_indices = np.flatnonzero(term_indices >= 0)
        width = self.width
        slots = width - self.pair_slots + hashes % self.pair_slots
        slots[known_indices] = self.slots[term_indices[known_indices]]
        return np.divmod(_distinct(rows * width + slots), width)


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. ``vectors`` has one row per slot in ``table``; ``weights`` excludes the pair slots."""

    table: TermTable
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum passage probability. Every text has at least one passage; the last may be short."""
        terms = Terms.of(texts)
        stride = PASSAGE_TERMS // 2
        width = self.table.width
        lengths = np.bincount(terms.rows, minlength=len(texts))
        block_offsets = sizes_to_offsets(np.maximum(-(-lengths // stride), 2))
        positions = np.arange(len(terms.rows)) - sizes_to_offsets(lengths)[terms.rows]
        blocks, slots = self.table.presence(
            *_hash_terms(terms, block_offsets[terms.rows] + positions // stride)
        )

        # Passage n spans blocks n - 1 and n, so the passage at a text's first block crosses a text boundary and is masked.
        keys = blocks * width + slots
        log_odds = self._log_odds(
            *np.divmod(_distinct(np.concatenate([keys, keys + width])), width),
            block_offsets[-1] + 1,
        )
        log_odds[block_offsets] = -np.inf
        return _sigmoid(np.maximum.reduceat(log_odds, block_offsets[:-1]))

    def _log_odds(
        self, passages: np.ndarray, slots: np.ndarray, num_passages: int
    ) -> np.ndarray:
        def sum_by_passage(values: np.ndarray) -> np.ndarray:
            return np.bincount(passages, values[slots], minlength=num_passages)

        # The sum of all pairwise products equals (square of the sum - sum of the squares) / 2.
        interactions = (
            sum(sum_by_passage(factor) ** 2 for factor in self.vectors.T)
            - sum_by_passage((self.vectors**2).sum(axis=1))
        ) / 2
        return (
            self.bias
            + sum_by_passage(np.pad(self.weights, (0, self.table.pair_slots)))
            + interactions
        )


def fit(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on ``text`` and ``label`` (1 for toxic).

    Unlabeled rows are ignored. Texts with the same terms are deduplicated and labeled toxic if any duplicate is. With
    no examples, every text scores 0.5; with only one class, every text scores the smoothed toxic rate.
    """
    labeled = examples.select("text", col("label").cast("int")).filter(
        isnotnull("label")
    )
    hashed = with_arrow_columns(
        labeled, [text_or_empty("text")], "terms array<long>", _distinct_term_hashes
    )
    sample = _sample_distinct_examples(
        stage_arrow_results(hashed.select("terms", "label")).frame, config.max_examples
    )
    num_toxic = sample.metrics["toxic"] or 0
    num_examples = sample.row_count
    prior = float(np.log((num_toxic + 1) / (num_examples - num_toxic + 1)))
    if num_toxic in (0, num_examples):
        empty_table = TermTable(np.zeros(0, np.int64), np.zeros(0, np.int64), 1)
        return FactorizationMachine(
            empty_table, prior, np.zeros(0), np.zeros((1, config.factors))
        )
    table, evidence = _assign_slots(sample, config)
    row_bytes = (table.width + 7) // 8

    def pack_features(term_lists: pa.Array) -> list[pa.Array]:
        rows = np.repeat(
            np.arange(len(term_lists)), pc.list_value_length(term_lists).to_numpy()
        )
        rows, slots = table.presence(rows, term_lists.flatten().to_numpy())
        packed = np.zeros((len(term_lists), row_bytes), np.uint8)
        np.bitwise_or.at(
            packed, (rows, slots // 8), (128 >> slots % 8).astype(np.uint8)
        )
        return [pa.array([row.tobytes() for row in packed], pa.binary())]

    packed = with_arrow_columns(
        sample.frame, [col("terms")], "bits binary", pack_features
    )
    bitmaps, labels = zip(*sorted(packed.select("bits", "label").collect()))
    packed_features = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(
        num_examples, row_bytes
    )
    return FactorizationMachine(
        table, *_fit_adagrad(packed_features, np.array(labels), evidence, prior, config)
    )


def score(
    documents: DataFrame,
    model: FactorizationMachine,
    threshold: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``, which is 1 if the score is at least ``threshold``.

    Every row, including duplicates, is scored independently on its full text. Null or empty text is scored from the
    bias alone. Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    scored = with_arrow_columns(
        documents,
        [text_or_empty(text)],
        "score double",
        lambda texts: [pa.array(model.probabilities(texts))],
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_distinct_examples(examples: DataFrame, max_examples: int) -> StagedFrame:
    """Sample distinct examples by hash key alone, so no single task has to collect their term arrays."""
    keyed = examples.withColumn("key", xxhash64("terms"))
    sampled_keys = (
        keyed.groupBy("key")
        .agg(F.max("label").alias("label"))
        .orderBy("key")
        .limit(max_examples)
    )
    sample = (
        keyed.drop("label")
        .join(broadcast(sampled_keys), "key")
        .select("terms", "label")
        .distinct()
    )
    return stage_as_table(sample, toxic=F.sum("label"))


def _assign_slots(
    sample: StagedFrame, config: TrainingConfig
) -> tuple[TermTable, np.ndarray]:
    """Return the term table and the mean evidence per slot.

    A term's evidence is the log-likelihood ratio of its toxic rate against the overall rate. Terms share a slot only
    if they are associated with the same class, so their effects do not cancel out.
    """
    counts = (
        sample.frame.select(explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
        .filter(col("texts") > 1)
    )
    counts = stage_as_table(counts).frame
    toxic_rate = sample.metrics["toxic"] / sample.row_count

    def class_llr(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / col("texts") / expected_rate)
        ).otherwise(0)

    evidence = class_llr(col("toxic"), toxic_rate) + class_llr(
        col("texts") - col("toxic"), 1 - toxic_rate
    )
    scored_terms = counts.withColumn("evidence", evidence)
    common_terms = scored_terms.orderBy(desc("texts"), "term").limit(
        config.common_terms
    )
    predictive_terms = scored_terms.orderBy(desc("evidence"), "term").limit(
        config.own_slots - config.common_terms
    )
    term_class = (col("toxic") > toxic_rate * col("texts")).cast("int")
    # Shared slots are negative, so taking the max prefers the dedicated slot when a term has both.
    shared_slot = (
        -1 - term_class - 2 * pmod(xxhash64("term"), lit(config.shared_slots // 2))
    )
    shared_terms = scored_terms.filter(
        col("evidence") >= _STRONG_EVIDENCE_THRESHOLD
    ).withColumn("slot", shared_slot)
    candidates = (
        common_terms.union(predictive_terms)
        .withColumn("slot", col("term"))
        .union(shared_terms)
    )
    assignments = (
        candidates.groupBy("term", "evidence")
        .agg(F.max("slot").alias("slot"))
        .toArrow()
        .sort_by("term")
    )
    slots = np.unique(assignments["slot"].to_numpy(), return_inverse=True)[1]
    mean_evidence = np.bincount(
        slots, assignments["evidence"].to_numpy()
    ) / np.bincount(slots)
    return (
        TermTable(assignments["term"].to_numpy(), slots, config.pair_slots),
        mean_evidence,
    )


def _fit_adagrad(
    packed_features: np.ndarray,
    labels: np.ndarray,
    evidence: np.ndarray,
    bias: float,
    config: TrainingConfig,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimize log loss with proximal AdaGrad, using regularization that weakens as the training set grows.

    Weights with less ``evidence`` are penalized more heavily (adaptive lasso). Weights are constrained to be
    non-negative; otherwise enough benign words could offset abusive ones.

    The interaction term grows quadratically with a text's active slots, so the initial step size for the vectors
    shrinks as texts have more of them. For the same reason, dropout is applied at twice the rate to every second
    example and not at all to the rest: a model trained only on masked texts would overestimate the interactions in
    complete ones. The step size reduction scales with slot frequency, or the vectors of rare terms would barely update.
    """
    rng = np.random.default_rng(config.seed)
    width = len(evidence) + config.pair_slots
    slot_frequencies = sum(
        np.unpackbits(row, count=width).astype(np.int32) for row in packed_features
    ) / len(packed_features)
    weight_penalties = (
        config.weight_penalty
        / len(labels)
        / (1 + (evidence / _STRONG_EVIDENCE_THRESHOLD) ** 4)
    )
    weights = np.zeros(len(evidence), np.float32)
    vectors = rng.normal(0, 0.01, (width, config.factors)).astype(np.float32)
    vectors[slot_frequencies == 0] = 0
    # Without a nonzero initial accumulator, AdaGrad would weight a rare inflection as heavily as its common stem.
    bias_accum = 1e-2
    weight_accum = np.full_like(weights, 1e-2)
    vector_accum = (1 + slot_frequencies * slot_frequencies.sum()).astype(np.float32)
    dropout_thresholds = np.resize(
        [0, round(2 * 256 * config.dropout)], (_BATCH_ROWS, 1)
    )
    for _ in range(config.steps):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        keep_mask = (
            rng.integers(256, size=(_BATCH_ROWS, width), dtype=np.uint8)
            >= dropout_thresholds
        )
        features = (
            np.unpackbits(packed_features[batch_indices], axis=1, count=width)
            & keep_mask
        ).astype(np.float32)
        factor_sums = features @ vectors
        linear_coefs = (
            np.pad(weights, (0, config.pair_slots)) - (vectors**2).sum(axis=1) / 2
        )
        log_odds = bias + features @ linear_coefs + (factor_sums**2).sum(axis=1) / 2
        errors = ((_sigmoid(log_odds) - labels[batch_indices]) / _BATCH_ROWS).astype(
            np.float32
        )

        bias_grad = float(errors.sum())
        weight_grads = errors @ features[:, : len(weights)]
        # Each text updates the vectors of all its slots at once, so damp its gradient to keep long texts from overshooting.
        damped_errors = errors / (
            1
            + np.abs(errors)
            * (features @ (config.learning_rate / np.sqrt(vector_accum)))
        )
        vector_grads = (
            features.T @ (damped_errors[:, None] * factor_sums)
            - (damped_errors @ features)[:, None] * vectors
        )
        bias_accum += bias_grad**2
        weight_accum += weight_grads**2
        vector_accum += (vector_grads**2).sum(axis=1)

        bias -= config.learning_rate * bias_grad / bias_accum**0.5
        step_sizes = config.learning_rate / np.sqrt(weight_accum)
        weights -= np.minimum(step_sizes * (weight_grads + weight_penalties), weights)
        step_sizes = config.learning_rate / np.sqrt(vector_accum)[:, None]
        vectors = (vectors - step_sizes * vector_grads) / (
            1 + step_sizes * config.factor_penalty / len(labels)
        )
    return bias, weights.astype(np.float64), vectors.astype(np.float64)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _hash_terms(terms: Terms, segment_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (segment ID, term hash) pairs as two arrays.

    ``segment_ids`` identifies the text, or block of a text, that contains each of the ``terms``. The lowest bit of a
    hash is 1 for a repetition feature and 0 for a plain occurrence.
    """
    key_arrays = []
    for prefix_length in (None, *STEM_LENGTHS):
        hashes = (terms.hashes(prefix_length) >> (64 - _HASH_BITS)).view(np.int64) & ~1
        term_ids = (
            pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        occurrences = np.sort(term_ids << 32 | np.arange(len(hashes)))
        is_repeat = np.diff(occurrences) <= REPEAT_DISTANCE
        prev_pos, next_pos = (
            packed[is_repeat] & 0xFFFFFFFF
            for packed in (occurrences[:-1], occurrences[1:])
        )
        keys = segment_ids << _HASH_BITS | hashes
        key_arrays += [
            keys,
            keys[next_pos[terms.rows[prev_pos] == terms.rows[next_pos]]] | 1,
        ]
    distinct_keys = _distinct(np.concatenate(key_arrays))
    return distinct_keys >> _HASH_BITS, distinct_keys & (2**_HASH_BITS - 1)


def _distinct_term_hashes(texts: pa.Array) -> list[pa.Array]:
    terms = Terms.of(texts)
    rows, hashes = _hash_terms(terms, terms.rows)
    return [build_list_array(hashes, np.bincount(rows, minlength=len(texts)))]
