"""Per-household selection over a small, broadcast list of candidates.

Each decision year's candidates (a few dozen metros) are gathered into one
array sorted by metro and broadcast.  A household row then scores, filters
and picks from that array with higher-order functions, so recommending for
a billion households is a map-only job: the household table is never
shuffled, and nothing about a household leaves its task.  A candidate table
beyond the broadcast bound goes through ``best_by_join`` instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.scores import (
    AIR_WEIGHT_NAMES,
    CRIME_WEIGHT_NAMES,
    WEIGHT_NAMES,
    buy_burden,
    objective,
    rent_burden,
)
from hearth.operators.joins import BROADCAST_MAX_ROWS
from hearth.presets import BUY_MONTHS, BUY_YEARS, OBJECTIVE_DIGITS, SAMPLED_DRAWS, SEED, WEEKLY_HOURS

Metric = Callable[[str], Column]


@dataclass(frozen=True)
class Objective:
    """How a household scores a candidate: its burden term and what its budget caps."""

    name: str
    burden: Callable[[Metric], Column]
    priced: Callable[[Metric], Column]
    cap: Callable[[], Column]

    def score(self, m: Metric = F.col) -> Column:
        w = [F.col(n) for n in WEIGHT_NAMES]
        l = [F.col(n) for n in AIR_WEIGHT_NAMES]
        g = [F.col(n) for n in CRIME_WEIGHT_NAMES]
        return objective(self.burden(m), w, l, g, m)

    def affordable(self, m: Metric = F.col) -> Column:
        """Within budget, bound inclusive; null when either side is null."""
        return self.priced(m) <= self.cap()


# Renting: the wage needed for housing over hourly income; affordable when that
# wage is at most ratio * income.
RENT = Objective(
    "rent",
    burden=lambda m: rent_burden(m("housing_wage"), F.col("income")),
    priced=lambda m: m("housing_wage"),
    cap=lambda: F.col("ratio") * F.col("income"),
)
# Buying: predicted home value over the housing wage; affordable when the value
# is at most ratio * income * 12 * 40.
BUY = Objective(
    "buy",
    burden=lambda m: buy_burden(m("predicted_value"), m("housing_wage")),
    priced=lambda m: m("predicted_value"),
    cap=lambda: F.col("ratio") * F.col("income") * F.lit(BUY_MONTHS) * F.lit(BUY_YEARS),
)

# The same for households whose income is hourly: full-time work makes it monthly.
BUY_HOURLY = replace(BUY, cap=lambda: F.col("ratio") * (F.col("income") * WEEKLY_HOURS * 52 / 12) * BUY_MONTHS * BUY_YEARS)


def fits_in_arrays(candidates: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether the candidate table is small enough to ship whole to every task."""
    return candidates.count() <= max_rows


def candidate_lists(candidates: DataFrame) -> DataFrame:
    """One row per year: that year's candidates as an array of structs sorted by metro, for broadcast.

    Callers check the candidate table with ``fits_in_arrays`` first.
    """
    fields = [c for c in candidates.columns if c not in ("metro", "year")]
    per_year = candidates.groupBy("year").agg(
        F.array_sort(F.collect_list(F.struct("metro", *fields))).alias("candidates")
    )
    return F.broadcast(per_year.withColumnRenamed("year", "decision_year"))


def best_by_join(households: DataFrame, candidates: DataFrame, obj: Objective, out: str = "_best") -> DataFrame:
    """``best_exact`` for a candidate table too large to broadcast.

    Households meet the candidates of their decision year in a (shuffled)
    join; the arg-min per household is an aggregate combined inside each task
    before its shuffle; households without an affordable candidate keep their
    row through a left join back.
    """
    cands = candidates.withColumnRenamed("year", "decision_year")
    value = obj.score()
    pairs = households.join(cands, "decision_year").select(
        "household_id",
        F.when(obj.affordable() & value.isNotNull(), F.struct(
            F.round(value, OBJECTIVE_DIGITS).alias("score"), F.col("metro").alias("metro"), value.alias("objective")
        )).alias("_choice"),
    )
    best = pairs.groupBy("household_id").agg(F.min("_choice").alias(out))
    return households.join(best, "household_id", "left")


def with_candidates(households: DataFrame, lists: DataFrame) -> DataFrame:
    """Attach the decision year's candidate array (null when the year has none)."""
    return households.join(lists, "decision_year", "left")


def _scored(obj: Objective) -> Column:
    """The candidate array with each candidate's rounded score, objective and affordability."""

    def one(c: Column) -> Column:
        value = obj.score(lambda n: c[n])
        return F.struct(
            F.round(value, OBJECTIVE_DIGITS).alias("score"),
            c["metro"].alias("metro"),
            value.alias("objective"),
            obj.affordable(lambda n: c[n]).alias("affordable"),
        )

    return F.transform(F.col("candidates"), one)


def best_exact(rows: DataFrame, obj: Objective, out: str = "_best") -> DataFrame:
    """Add ``out``: the affordable candidate with the lowest rounded objective, ties to the
    smallest metro, as struct(score, metro, objective); null when none is affordable."""
    scored = rows.withColumn("_scored", _scored(obj))
    eligible = F.filter(F.col("_scored"), lambda s: s["affordable"] & s["objective"].isNotNull())
    best = F.array_min(F.transform(eligible, lambda s: F.struct(s["score"], s["metro"], s["objective"])))
    return scored.withColumn(out, best).drop("_scored")


def best_sampled(
    rows: DataFrame, obj: Objective, draws: int = SAMPLED_DRAWS, seed: int = SEED, out: str = "_best"
) -> DataFrame:
    """Add ``out``: the best of ``draws`` uniform draws with replacement from the household's
    scorable candidates (non-null objective and affordability, in metro order).

    Draw j picks index pmod(xxhash64(seed, household_id, j), n), so the draws
    repeat for a seed and household on any partitioning.  Affordable draws
    rank first, then the lowest rounded objective, then the earliest draw that
    picked the candidate; the
    result is null when no affordable candidate was drawn.  Each intermediate
    array is its own column, computed once per household.
    """
    pooled = rows.withColumn(
        "_pool",
        F.filter(_scored(obj), lambda s: s["objective"].isNotNull() & s["affordable"].isNotNull()),
    ).withColumn("_n", F.size(F.col("_pool")).cast("bigint"))
    picks = F.when(
        F.col("_n") > 0,
        F.transform(
            F.sequence(F.lit(0), F.lit(draws - 1)),
            lambda j: F.pmod(F.xxhash64(F.lit(seed), F.col("household_id"), j), F.col("_n")),
        ),
    )
    # array_distinct keeps first occurrences in draw order, so a candidate's
    # position in it orders candidates by the draw that first picked them.
    drawn = pooled.withColumn("_picks", F.array_distinct(picks))
    hits = F.transform(
        F.col("_pool"),
        lambda s, i: F.struct(
            s["score"].alias("score"),
            F.array_position(F.col("_picks"), i.cast("bigint")).alias("first_draw"),
            s["metro"].alias("metro"),
            s["objective"].alias("objective"),
            s["affordable"].alias("affordable"),
        ),
    )
    chosen = F.transform(
        F.filter(hits, lambda h: (h["first_draw"] > 0) & h["affordable"]),
        lambda h: F.struct(h["score"], h["first_draw"], h["metro"], h["objective"]),
    )
    return drawn.withColumn(out, F.when(F.col("_n") > 0, F.array_min(chosen))).drop("_pool", "_n", "_picks")


def sampled_by_join(
    households: DataFrame, candidates: DataFrame, obj: Objective, draws: int = SAMPLED_DRAWS, seed: int = SEED, out: str = "_best"
) -> DataFrame:
    """``best_sampled`` for a candidate table too large to broadcast: the same draws, over candidates numbered by a window."""
    fields = [c for c in candidates.columns if c not in ("metro", "year")]
    value = obj.score()
    pairs = households.join(candidates.withColumnRenamed("year", "decision_year"), "decision_year").select(
        "household_id", F.struct("metro", *fields).alias("_candidate"), value.alias("objective"), obj.affordable().alias("affordable"),
    ).where(F.col("objective").isNotNull() & F.col("affordable").isNotNull())
    own = Window.partitionBy("household_id")
    numbered = pairs.withColumn("_i", F.row_number().over(own.orderBy("_candidate")) - 1).withColumn("_n", F.count(F.lit(1)).over(own))
    picks = F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.lit(draws - 1)), lambda j: F.pmod(F.xxhash64(F.lit(seed), F.col("household_id"), j), F.col("_n"))))
    first_draw = F.array_position(picks, F.col("_i").cast("bigint"))
    drawn = numbered.withColumn("first_draw", first_draw).where((F.col("first_draw") > 0) & F.col("affordable"))
    best = drawn.groupBy("household_id").agg(F.min(F.struct(
        F.round("objective", OBJECTIVE_DIGITS).alias("score"), "first_draw", F.col("_candidate.metro").alias("metro"), "objective")).alias(out))
    return households.join(best, "household_id", "left")


def count_candidates(obj: Objective) -> tuple[Column, Column]:
    """(candidates with a priced value, of which affordable) in the household's year."""
    cands = F.col("candidates")

    def count(keep) -> Column:
        return F.when(cands.isNull(), F.lit(0)).otherwise(F.size(F.filter(cands, keep))).cast("bigint")

    priced = count(lambda c: obj.priced(lambda n: c[n]).isNotNull())
    affordable = count(lambda c: obj.affordable(lambda n: c[n]))
    return priced, affordable
