"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

At a sampling rate of 1.4, every document in a source is included once, and a second time with
probability 0.4. Independent sampling would miss the target by many documents. Pivotal sampling
instead pairs up a source's documents and randomly transfers mass (expected words) between them
until one has an inclusion probability of 0 or 1. This preserves each document's marginal
probability and the pair's total mass. The undecided document moves up a reduction tree of small
groups until one document per source is left to round. Each source therefore ends up within half a
document of its target.

Uses only built-in Spark functions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cuvee.llm.storage import hold
from cuvee.llm.text import let, positions, text_or_empty, word_count
from cuvee.operators.ordered import running_count, running_sum, with_running
from cuvee.session import broadcast_if_small, checkpoint

Weights = Mapping[str | None, float] | Sequence[float]


def _join_keys() -> dict[str, Column]:
    """Return the source and sampling unit keys, wrapped in structs for null-safe joins."""
    content_hash = xxhash64(isnull("source"), "source", "text").alias("content")
    return {"origin": struct("source"), "unit": struct("doc_id", content_hash)}


def source_targets(
    sources: DataFrame, weights: Weights, volume: float, max_copies: float
) -> DataFrame:
    """Add a `target` column to `sources`, which has one row per `source` with its `source_size`.

    A budget of `volume` times the total size is allocated by weight. Each source is capped at
    `max_copies` times its size, and any excess is redistributed to the others by weight. `weights`
    is either a mapping from source to weight (missing sources get 0) or a sequence assigned
    round-robin to the sources in code point order, nulls last.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    weighted = checkpoint(_with_weights(sources, weights))
    budget = volume * (weighted.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: with sources sorted by cap / weight, the share per unit of weight rises while
    # sources hit their caps and falls afterwards. Its maximum applies to every uncapped source.
    cumulative = with_running(
        weighted.where(weight > 0).withColumn("room", cap / weight),
        [],
        ["room", "source"],
        limits=running_sum(cap),
        weights=running_sum(weight),
    )
    remaining_budget = lit(float(budget)) - (col("limits") - cap)
    share = remaining_budget / (col("weights_final") - col("weights") + weight)
    max_share = cumulative.agg(F.max(share)).first()[0] or 0.0
    return weighted.select(
        *sources.columns, least(cap, weight * max_share).alias("target")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("Weights must be given and must not be negative")
    if is_mapping:
        cases = [
            when(col("source").eqNullSafe(name), w) for name, w in zip(weights, values)
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_running(
        sources, [], [asc_nulls_last("source")], place=running_count()
    )
    weight = get(lit(values), ((col("place") - 1) % len(values)).cast("int"))
    return ranked.select(*sources.columns, weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute the number of `copies` of each document needed to meet the `source_targets`.

    Returns one row per input row, with `doc_id`, `source`, `size` in words, `source_size`,
    `target`, `copies` and the join key `unit`. Sampling depends only on `seed` and the data, not on
    partitioning or row order. Null is a valid source or ID. Documents with no words get only the
    integer part of their source's sampling rate. Duplicate rows all count and are sampled together
    as a single unit. Other columns are ignored, and empty input produces an empty plan.
    """
    if fan_in < 2:
        raise ValueError("A node of the reduction tree needs at least two children")
    keys = [key.alias(name) for name, key in _join_keys().items()]
    doc_sizes = docs.select(*keys, word_count(text_or_empty()).alias("size"))
    units = hold(
        doc_sizes.groupBy("origin", "unit", "size").agg(count("*").alias("n_rows"))
    )
    sources = units.groupBy(col("origin.source").alias("source")).agg(
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        count("*").alias("n_units"),
    )
    targets = source_targets(sources, weights, volume, max_copies)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    targets = targets.withColumns({"origin": struct("source"), "rate": rate})
    unit_rates = units.join(broadcast_if_small(targets), "origin")

    max_units = targets.agg(F.max("n_units")).first()[0] or 0
    sampled = _sample_extra_copies(unit_rates, max_units, seed, fan_in).withColumn(
        "extra", lit(1)
    )
    copies = (floor("rate") + coalesce("extra", lit(0))).cast("int").alias("copies")
    return (
        unit_rates.join(sampled, "unit", "left")
        .withColumn("repeat", explode(positions(col("n_rows"))))
        .select(
            "unit.doc_id", "source", "size", "source_size", "target", copies, "unit"
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of `docs` as many times as `plan_mix` specified, preserving all columns."""
    rows = docs.select(struct("*").alias("row"), _join_keys()["unit"].alias("unit"))
    selected = plan.where(col("copies") > 0).select("unit", "copies").distinct()
    repeated = rows.join(selected, "unit").select(
        "row", explode(positions(col("copies")))
    )
    return repeated.select("row.*")


def _sample_extra_copies(
    unit_rates: DataFrame, max_units: int, seed: int, fan_in: int
) -> DataFrame:
    """Sample the units that get one extra copy beyond the integer part of their `rate`."""
    capacity = (col("size") * col("n_rows")).cast("double")
    mass = capacity * (col("rate") - floor("rate"))
    leaf = pmod(xxhash64(lit(seed), "unit"), ceil(col("n_units") / fan_in))
    entry = struct("unit", capacity.alias("capacity"), mass.alias("mass"))
    undecided = unit_rates.where(mass > 0).select(
        "origin", leaf.alias("node"), entry.alias("entry")
    )

    samples = []
    while not samples or fan_in ** len(samples) < max_units:
        random_key = xxhash64(lit(seed), lit(len(samples)), "entry.unit").alias("lot")
        candidates = sort_array(collect_list(struct(random_key, "entry"))).alias(
            "entrants"
        )
        nodes = undecided.groupBy("origin", "node").agg(candidates)
        reduced = checkpoint(
            nodes.select(
                "origin", "node", _pivotal_sample(col("entrants")).alias("end")
            )
        )
        samples.append(reduced.select(explode("end.winners").alias("unit")))
        parent = floor(col("node") / fan_in).alias("node")
        undecided = reduced.select(
            "origin", parent, col("end.undecided").alias("entry")
        )
    rounded_up = undecided.where(2 * col("entry.mass") >= col("entry.capacity"))
    return reduce(DataFrame.union, samples, rounded_up.select("entry.unit"))


def _pivotal_sample(candidates: Column) -> Column:
    """Run sequential pivotal sampling; return the sampled `winners` and one `undecided` entry."""

    def make_state(undecided: Column, selected: Column) -> Column:
        return struct(undecided.alias("undecided"), selected.alias("winners"))

    def round_pair(acc: Column, candidate: Column) -> Column:
        current = acc["undecided"]
        incoming = candidate["entry"]
        selected = acc["winners"]
        total_mass = current["mass"] + incoming["mass"]
        # The current entry gets one of these two masses, with odds that preserve its expectation.
        min_mass = greatest(total_mass - incoming["capacity"], lit(0.0))
        max_mass = least(total_mass, current["capacity"])
        uniform_draw = shiftrightunsigned(xxhash64(candidate["lot"]), 11) / 2.0**53
        current_receives = (
            uniform_draw * (max_mass - min_mass) < current["mass"] - min_mass
        )

        def transfer_mass(pair: Column) -> Column:
            receiver, donor = pair[0], pair[1]
            excess = total_mass - receiver["capacity"]
            receiver_full = make_state(
                donor.withField("mass", excess),
                array_append(selected, receiver["unit"]),
            )
            donor_empty = make_state(receiver.withField("mass", total_mass), selected)
            return when(excess >= 0, receiver_full).otherwise(donor_empty)

        pair = when(current_receives, array(current, incoming)).otherwise(
            array(incoming, current)
        )
        return let(pair, transfer_mass)

    first = candidates[0]["entry"]
    rest = F.slice(candidates, 2, size(candidates))
    return aggregate(
        rest, make_state(first, array_repeat(first["unit"], 0)), round_pair
    )
