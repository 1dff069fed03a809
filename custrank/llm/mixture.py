"""Mixing document sources to target weights by iterative proportional fitting.

Tokens are summed by source, language and topic. The sums are then raked: scaled
along one of the three after the other, again and again, until each has the shares
asked for. The ratio of the raked to the actual tokens of a cell is the rate at which
its documents are sampled.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrank.session import materialize

MARGINS = ("source", "lang", "topic")
NAMES = [f"mix_{margin}" for margin in MARGINS]
Targets = Mapping[str, Mapping[str, float]]
CELLS_IN_MEMORY = 100_000
ROUNDS = 200
# Shares that are missed by more give a warning.
MISSED_SHARE = 0.01
BYTES_PER_TOKEN = 4
TEMPERATURE = 0.7
TOKEN_SHARE = 0.5
# Terms in any letter case, and a pattern that a text with one of them must match too. A text has the first topic that
# fits, or else is general prose. Looking for plain terms first spares most texts the slower patterns.
TOPICS = {
    "legal": (["license", "licence", "copyright", "warrant"], None),
    "contact": (["@"], r"[\w.]@\w+\.\w"),
    "web": (["http://", "https://", "www."], None),
    "tabular": ([" | "], None),
}
GENERAL = "general"
Topics = Mapping[str, tuple[Sequence[str], str | None]]


def topic_of(text: Column, topics: Topics = TOPICS) -> Column:
    lowered, found = F.lower(text), []
    for topic, (terms, pattern) in topics.items():
        for term in terms:
            holds = F.contains(lowered, F.lit(term))
            found.append(F.when(holds & text.rlike(pattern) if pattern else holds, F.lit(topic)))
    return F.coalesce(*found, F.lit(GENERAL))


def tempered(tokens: Mapping[str, float], exponent: float = TEMPERATURE) -> dict[str, float]:
    """Target shares proportional to a power of the actual ones: below 1 it lifts what is rare."""
    return {value: n**exponent for value, n in tokens.items()}


def rake(
    tokens: np.ndarray,
    targets: Sequence[np.ndarray],
    places: Sequence[np.ndarray] | None = None,
    *,
    rounds: int = ROUNDS,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Scale an array of non-negative sums until its margin along each axis has the target shares.

    ``places`` gives each sum's place along every axis, for a list of the cells that occur instead of a full array.
    Values without tokens can't be given any; their share goes to the others in proportion.
    """
    places = np.indices(tokens.shape) if places is None else places
    raked = tokens / max(tokens.sum(), 1e-300)
    for _ in range(rounds):
        before = raked
        for place, target in zip(places, targets):
            margin = np.bincount(place.ravel(), raked.ravel(), len(target)).astype(float)
            wanted = np.where(margin > 0, target, 0.0)
            wanted = wanted / max(wanted.sum(), 1e-300)
            raked = raked * np.divide(wanted, margin, out=np.zeros_like(margin), where=margin > 0)[place]
        if np.abs(raked - before).max(initial=0) < tolerance:
            break
    distance = max(_distance(raked, tokens, place, target) for place, target in zip(places, targets))
    if distance > MISSED_SHARE:
        warnings.warn(f"the target shares contradict each other: some are missed by up to {distance:.1%}", stacklevel=2)
    return raked


def _distance(raked: np.ndarray, tokens: np.ndarray, place: np.ndarray, target: np.ndarray) -> float:
    """The largest difference between a margin's shares and those asked for, among the values that have tokens."""
    margin, held = (np.bincount(place.ravel(), x.ravel(), len(target)) for x in (raked, tokens))
    wanted = np.where(held > 0, target, 0.0)
    return float(np.abs(margin / max(margin.sum(), 1e-300) - wanted / max(wanted.sum(), 1e-300)).max(initial=0))


def sampling_rates(tokens: np.ndarray, raked: np.ndarray, token_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability and weight of each cell's documents, for a sample with ``token_share`` of all tokens.

    Probability times weight is in proportion to raked over actual tokens. The weight is
    1 unless a cell would have to be taken more than whole, in which case it makes up for the rest.
    """
    actual = tokens / max(tokens.sum(), 1e-300)
    ratio = np.divide(raked, actual, out=np.zeros_like(raked), where=actual > 0)
    low, high = 0.0, 1.0 / max(ratio[ratio > 0].min(initial=1.0), 1e-12)
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if (actual * np.minimum(1, middle * ratio)).sum() < token_share else (low, middle)
    rate = high * ratio
    return np.minimum(rate, 1), np.maximum(rate, 1)


def rates_in_memory(cells: DataFrame, targets: Targets, token_share: float) -> DataFrame:
    """The cells with ``mix_probability`` and ``mix_weight``, computed at once."""
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy().astype(float)
    places, shares = [], []
    for margin, name in zip(MARGINS, NAMES):
        values, place = np.unique(np.array(table[name].to_pylist(), object), return_inverse=True)
        wanted = targets.get(margin) or tempered(dict(zip(values, np.bincount(place, tokens, len(values)))))
        places.append(place)
        shares.append(np.array([wanted.get(value, 0.0) for value in values], float))
    probability, weight = sampling_rates(tokens, rake(tokens, shares, places), token_share)
    rates = zip(*(table[name].to_pylist() for name in NAMES), probability.tolist(), weight.tolist())
    schema = ", ".join(f"{name} string" for name in NAMES) + ", mix_probability double, mix_weight double"
    return F.broadcast(cells.sparkSession.createDataFrame(list(rates), schema))


def rates_by_joins(cells: DataFrame, targets: Targets, token_share: float) -> DataFrame:
    """The same as ``rates_in_memory`` for any number of cells: every value has a factor, found by grouped sums and joins."""
    spark, factors = cells.sparkSession, {}
    for margin, name in zip(MARGINS, NAMES):
        sums = cells.groupBy(name).agg(F.sum("tokens").cast("double").alias("n"))
        if given := targets.get(margin):
            own = spark.createDataFrame([(value, float(share)) for value, share in given.items()], f"{name} string, wanted double")
            sums = sums.join(own, name, "left").withColumn("wanted", F.coalesce("wanted", F.lit(0.0)))
        else:
            sums = sums.withColumn("wanted", F.pow("n", F.lit(TEMPERATURE)))
        factors[name] = materialize(sums.select(name, "wanted", F.lit(1.0).alias(f"{name}_factor")), "mixture-factors")

    def scaled(names: Sequence[str]) -> DataFrame:
        table = cells.withColumn("ratio", F.lit(1.0))
        for name in names:
            table = table.join(factors[name].drop("wanted"), name).withColumn("ratio", F.col("ratio") * F.col(f"{name}_factor"))
        return table.select(*NAMES, "tokens", "ratio")

    for _ in range(ROUNDS):
        settled = True
        for name in NAMES:
            factor, others = f"{name}_factor", scaled([x for x in NAMES if x != name])
            margins = others.groupBy(name).agg(F.sum(F.col("tokens") * F.col("ratio")).alias("margin"))
            new = F.coalesce(F.try_divide("wanted", "margin"), F.lit(0.0)).alias(factor)
            step = factors[name].withColumnRenamed(factor, "old").join(margins, name).select(name, "wanted", "old", new)
            step = materialize(step, "mixture-factors")
            change = F.try_divide(factor, "old")
            least, most = step.where(F.col(factor) > 0).agg(F.min(change), F.max(change)).first()
            settled = settled and (least is None or most <= least * (1 + 1e-7))
            factors[name] = step.drop("old")
        if settled:
            break
    else:
        warnings.warn("the target shares contradict each other: some are missed", stacklevel=2)
    ratios = materialize(scaled(NAMES), "mixture-ratios")
    ratio, rate = F.col("ratio"), 0.0
    total, least = ratios.agg(F.sum("tokens"), F.min(F.when(ratio > 0, ratio))).first()
    while least:
        whole = ratio * rate >= 1
        taken = F.sum(F.when(whole, F.col("tokens")).otherwise(0))
        taken, rest = ratios.agg(taken, F.sum(F.when(whole, 0.0).otherwise(F.col("tokens") * ratio))).first()
        # Cells that are taken whole leave more to the others, which may make these whole in turn.
        higher = min((token_share * total - taken) / rest, 1 / least) if rest else rate
        if higher <= rate * (1 + 1e-12):
            break
        rate = higher
    probability, weight = F.least(ratio * rate, F.lit(1.0)), F.greatest(ratio * rate, F.lit(1.0))
    return ratios.select(*NAMES, probability.alias("mix_probability"), weight.alias("mix_weight"))


def drawn(seed: int) -> Column:
    """A number from 0 to below 1 that depends on the row's doc_id and text alone."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))


def sample_mixture(
    documents: DataFrame,
    *,
    targets: Targets | None = None,
    token_share: float = TOKEN_SHARE,
    topics: Topics = TOPICS,
    seed: int = 42,
    most_in_memory: int = CELLS_IN_MEMORY,
) -> DataFrame:
    """Sampled rows with all their columns, and ``mix_topic``, ``mix_tokens``, ``mix_probability``, ``mix_weight``.

    ``targets`` gives shares of tokens by value for ``source``, ``lang`` or ``topic``; values that it
    leaves out of one of these get none. What is not given at all is tempered from the actual shares. Every value
    counts by itself, however many there are, and a null source or language is a value like any other.
    Up to ``most_in_memory`` cells are raked in memory and more by joins. Tokens are estimated from the text's
    bytes, and a text without any counts as one token. Whether a row is taken depends on its doc_id, its text and
    the seed alone, so repeated rows go together. An empty table stays empty. Columns of ``documents`` that
    are called like one of the results are replaced. Targets that contradict each other give a warning.
    """
    given = {name: f"_{name}" for name in ("mix_source", "mix_lang") if name in documents.columns}
    documents = documents.withColumnsRenamed(given)
    size = F.greatest(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / BYTES_PER_TOKEN), F.lit(1))
    columns = {
        "mix_source": F.coalesce(F.col("source").cast("string"), F.lit("(none)")),
        "mix_lang": F.coalesce(F.col("lang").cast("string"), F.lit("(none)")),
        "mix_topic": topic_of(F.coalesce("text", F.lit("")), topics),
        "mix_tokens": size,
    }
    described = documents.withColumns(columns)
    cells = materialize(described.groupBy(*NAMES).agg(F.sum("mix_tokens").alias("tokens")), "mixture-cells")
    rates_of = rates_in_memory if cells.count() <= most_in_memory else rates_by_joins
    rates = rates_of(cells, targets or {}, token_share)
    return described.join(rates, NAMES).where(drawn(seed) < F.col("mix_probability")).drop(
        "mix_source", "mix_lang"
    ).withColumnsRenamed({name: column for column, name in given.items()})


def repeat_by_weight(sample: DataFrame, *, seed: int = 43) -> DataFrame:
    """The rows of a sampled mixture, each as often as its ``mix_weight`` says, so that plain rows have the target shares.

    The fraction of a weight is the probability of one more copy.
    """
    weight = F.col("mix_weight")
    copies = F.floor(weight) + (drawn(seed) < weight - F.floor(weight)).cast("long")
    return sample.withColumn("mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies))).drop("mix_copy")
