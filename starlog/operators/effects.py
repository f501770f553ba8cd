"""The additive rating model: sequential shrunken mean effects.

    stars ~ mu + b_film + b_user + b_genres + b_year + b_week

Effects are fitted one key at a time, in order, in a single pass without
back-fitting.  With r_0 = stars - mu, the effect of a key value is
sum(r_{j-1}) / (n + |lam|) over the fit rows with that value, and r_j subtracts it.
lam = 0 gives plain mean residuals.  A NULL key value is a group of its own and
matches itself when scoring (null-safe joins).

Many models are fitted at once: every effect table stores an array with one slot for each
training set and penalty, so a grid of penalties, the folds of a cross validation or the years
of a backtest cost the same aggregates as a single fit.  Long lists are cut into chunks so that
the aggregates stay within whole-stage code generation limits.

The first effect (film) follows from a count and a sum for every penalty, so rows carry these two
numbers, not its slots, to the tasks of the second key (user), where all their slots are summed up.
Rows are joined to the user effects once; the sums of what is left for each later key, and the
counts of rows that each pair of later keys shares, then say all that the other fits need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (effect name, key column) in fitting order.
EFFECT_KEYS: tuple[tuple[str, str], ...] = (
    ("item", "film_id"),
    ("user", "user_id"),
    ("genres", "genres"),
    ("year", "year"),
    ("week", "review_week"),
)

MAX_SLOTS = 40

# Keys with so many values that their effects may be too large to send to all tasks.
MANY_VALUED = ("film_id", "user_id")


@dataclass
class EffectTables:
    """Fitted effect tables: key column, ``n`` and ``b`` (one array slot per lam)."""

    mu: float
    lams: list[float]
    keys: tuple[tuple[str, str], ...]
    tables: list[DataFrame]

    def at_slot(self, slot: int) -> "EffectTables":
        """The same model reduced to one penalty slot (smaller tables to join)."""
        tables = [t.select(t.columns[0], "n", F.array(F.col("b")[slot]).alias("b"))
                  for t in self.tables]
        return EffectTables(mu=self.mu, lams=[self.lams[slot]], keys=self.keys, tables=tables)


def looked_up(table: DataFrame, key: str) -> DataFrame:
    """A table with one row for each value of ``key``, to be joined to many rows.

    Rows are looked up in a hash table of their partition's values.  A merge join would sort them,
    and the rows of one frequent film or user are too many for the memory of a task.
    """
    return table.hint("shuffle_hash") if key in MANY_VALUED else table


def attach(df: DataFrame, table: DataFrame, key: str, alias: str) -> DataFrame:
    """Left-join one effect table on its key, NULL matching NULL; adds column ``alias``."""
    right = looked_up(table.select(F.col(key).alias("_k"), F.col("b").alias(alias)), key)
    return df.join(right, df[key].eqNullSafe(right["_k"]), "left").drop("_k")


class TrainingSets:
    """Slots for every training set and penalty, and SQL text for their sums.

    Expressions are written as SQL text: one parse per expression instead of one Column object
    per operator keeps wide grids cheap to plan.
    """

    def __init__(self, sets: Sequence[tuple[str, float]], lams: Sequence[float], outcome: str = "stars"):
        self.rules = [rule for rule, _ in sets]
        self.means = [f"CAST({float(mu)!r} AS DOUBLE)" for _, mu in sets]
        self.lams = [abs(float(x)) for x in lams]
        self.slots = [(s, lam) for s in range(len(sets)) for lam in self.lams]
        self.outcome = outcome
        # With one penalty, rows may carry the first effect itself instead of its totals.
        self.carries_effect = False
        if len(self.slots) > MAX_SLOTS:
            raise ValueError(f"at most {MAX_SLOTS} slots per fit; fit chunks separately")
        self.counts = [F.expr(f"count_if({rule}) AS _n{s}") for s, rule in enumerate(self.rules)]

    def totals(self, rows: DataFrame, key: str) -> DataFrame:
        """By value of the first key: ``_n<set>`` rows, and ``_y<set>``, their sum less the mean."""
        sums = [F.expr(f"sum(IF({rule}, `{self.outcome}`, 0D)) - {mu} * count_if({rule}) AS _y{s}")
                for s, (rule, mu) in enumerate(zip(self.rules, self.means))]
        return rows.groupBy(key).agg(*self.counts, *sums)

    def first_effect(self, slot: int) -> str:
        """The first key's effect on a row that carries the totals of its key."""
        s, lam = self.slots[slot]
        if self.carries_effect:
            return f"_y{s}"
        return f"_y{s} / (_n{s} + CAST({lam!r} AS DOUBLE))"

    def effects(self, grouped: DataFrame, key: str, residuals: Sequence[str]) -> DataFrame:
        """An effect table from each key's counts ``_n<set>`` and sums of residuals by slot."""
        n = ", ".join(f"_n{s}" for s in range(len(self.rules)))
        b = ", ".join(f"IF(_n{s} = 0, NULL, ({r}) / (_n{s} + CAST({lam!r} AS DOUBLE)))"
                      for (s, lam), r in zip(self.slots, residuals))
        return grouped.select(key, F.expr(f"array({n}) AS n"), F.expr(f"array({b}) AS b"))

    def residuals(self, known: str = "") -> list[Column]:
        """Sums ``_p<slot>`` of what the first effect, and ``known`` by slot, leave of the rows."""
        return [F.expr(f"sum(IF({self.rules[s]}, `{self.outcome}` - {self.means[s]}"
                       f" - {self.first_effect(i)}{known.format(i)}, 0D)) AS _p{i}")
                for i, (s, _) in enumerate(self.slots)]


def attach_in_place(df: DataFrame, table: DataFrame, key: str, alias: str) -> DataFrame:
    """As ``attach``, but rows that are dealt out by ``key`` stay where they are.

    A null-safe comparison would deal them out anew, so the one effect of NULL is joined apart.
    """
    right = table.select(F.col(key).alias("_k"), F.col("b").alias("_some"))
    of_null = F.broadcast(right.where("_k IS NULL").select(F.col("_some").alias("_none")))
    return df.join(looked_up(right, key), df[key] == right["_k"], "left").join(of_null, df[key].isNull(), "left") \
        .withColumn(alias, F.coalesce("_some", "_none")).drop("_k", "_some", "_none")


def carry_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Rows with the totals of their first key, NULL matching NULL."""
    right = looked_up(totals.withColumnRenamed(key, "_k"), key)
    return rows.join(right, rows[key].eqNullSafe(right["_k"]), "left").drop("_k")


def fit_later_effects(carrying: DataFrame, fit: TrainingSets, keys: Sequence[tuple[str, str]],
                      write: Callable[[str, DataFrame], DataFrame], upto: int | None = None,
                      rows: DataFrame | None = None) -> list[DataFrame]:
    """Fit all effects but the first, up to ``upto``, on rows that carry the first key's totals.

    ``rows`` are the same rows before they were given these totals and moved, if they were: that is
    all that counting needs.
    """
    (name, second), *others = keys[1:]
    own = [f"_p{i}" for i in range(len(fit.slots))]
    # The totals of a row's first key must not be taken for the counts of the second.
    sized = [F.expr(f"count_if({rule}) AS _c{s}") for s, rule in enumerate(fit.rules)]
    names = {f"_c{s}": f"_n{s}" for s in range(len(fit.rules))}
    tables = [write(name, fit.effects(carrying.groupBy(second).agg(*sized, *fit.residuals())
                                      .withColumnsRenamed(names), second, own))]
    if not others or (upto is not None and upto < 3):
        return tables
    later = [key for _, key in others]
    parts = _cells(attach_in_place(carrying, tables[0], second, "_b"), fit, later, [[k] for k in later],
                   fit.residuals(" - _b[{}]"))
    parts = write("cells", _with_pairs(parts, carrying if rows is None else rows, fit, later))
    return tables + _fit_cells(parts, fit, others[:None if upto is None else upto - 2], later, write)


def _cells(rows: DataFrame, fit: TrainingSets, later: list[str], groups: list[list[str]],
           sums: Sequence[Column] = ()) -> DataFrame:
    """Counts ``_n`` by set, and sums ``_r`` by slot, of the rows that share the keys of each group."""
    sized = [F.expr(f"count_if({rule}) AS _c{s}") for s, rule in enumerate(fit.rules)]
    left = F.array(*[f"_p{i}" for i in range(len(fit.slots))]) if sums else F.lit(None)
    grouped = rows.groupingSets([[F.col(k) for k in group] for group in groups], *[F.col(k) for k in later])
    return grouped.agg(F.grouping_id().alias("_group"), *sized, *sums).select(
        "_group", *later, F.array(*[f"_c{s}" for s in range(len(fit.rules))]).alias("_n"),
        left.cast("array<double>").alias("_r"))


def _with_pairs(parts: DataFrame, rows: DataFrame, fit: TrainingSets, later: list[str]) -> DataFrame:
    """The cells of single keys, and the counts of rows that each pair of keys shares."""
    pairs = [[a, b] for j, b in enumerate(later) for a in later[:j]]
    return parts.unionByName(_cells(rows, fit, later, pairs)) if pairs else parts


def _fit_cells(parts: DataFrame, fit: TrainingSets, others: Sequence[tuple[str, str]], later: list[str],
               write: Callable[[str, DataFrame], DataFrame]) -> list[DataFrame]:
    """Fit the effects of ``others``, which come after the second, from the cells of all ``later`` keys."""
    def group(*held: str) -> int:
        """The id of the rows that are grouped by these keys."""
        return sum(1 << i for i, key in enumerate(reversed(later)) if key not in held)

    tables: list[DataFrame] = []
    for j, (name, key) in enumerate(others):
        left = parts.where(F.col("_group") == group(key)).select(key, "_n", "_r")
        for (_, earlier), table in zip(others[:j], tables):
            shared = attach(parts.where(F.col("_group") == group(earlier, key)), table, earlier, "_b")
            taken = ", ".join(f"-_n[{s}] * _b[{i}]" for i, (s, _) in enumerate(fit.slots))
            left = left.unionByName(shared.select(
                key, F.expr("transform(_n, x -> 0L) AS _n"), F.expr(f"array({taken}) AS _r")))
        grouped = left.groupBy(key).agg(
            *[F.expr(f"sum(_n[{s}]) AS _n{s}") for s in range(len(fit.rules))],
            *[F.expr(f"sum(_r[{i}]) AS _p{i}") for i in range(len(fit.slots))])
        tables.append(write(name, fit.effects(grouped, key, [f"_p{i}" for i in range(len(fit.slots))])))
    return tables


def fit_dealt_rows(dealt: DataFrame, fit: TrainingSets, marks: Sequence[str],
                   write: Callable[[str, DataFrame], DataFrame],
                   keys: Sequence[tuple[str, str]] = EFFECT_KEYS) -> list[DataFrame]:
    """As ``fit_training_sets``, on rows that are dealt out by the first key (film), for many sets.

    ``marks`` are the columns that the rules of the sets read.  No row is moved with a number for
    each set: a film's effects go once to each group of users, with the group's ratings of the film.
    What the first two effects leave for the later keys is summed up apart for each of the two.
    """
    (name, first), (second_name, second), *others = keys
    later = [key for _, key in others]
    slots = [(i, fit.rules[s], fit.means[s]) for i, (s, _) in enumerate(fit.slots)]
    left = [F.expr(f"sum(IF({rule}, `{fit.outcome}` - {mu} - _b[{i}], 0D)) AS _p{i}") for i, rule, mu in slots]
    films = write(name, fit.effects(fit.totals(dealt, first), first, [f"_y{s}" for s, _ in fit.slots]))
    groups = dealt.sparkSession.sparkContext.defaultParallelism
    together = dealt.groupBy(first, F.pmod(F.hash(second), F.lit(groups)).alias("_users")).agg(
        F.collect_list(F.struct(second, fit.outcome, *marks)).alias("_rows"))
    # Lists of plain numbers take half the room of a list of rows.
    lists = [f"_rows.`{c}` AS `{c}`" for c in (second, fit.outcome, *marks)]
    sent = attach_in_place(together, films, first, "_b").selectExpr("_users", "_b", *lists) \
        .repartition(groups, "_users").select("_b", F.inline(F.arrays_zip(second, fit.outcome, *marks)))
    users = write(second_name, fit.effects(sent.groupBy(second).agg(*fit.counts, *left), second,
                                           [f"_p{i}" for i, *_ in slots]))
    if not others:
        return [films, users]
    single = [[k] for k in later]
    of_users = _cells(attach_in_place(dealt.select(second, *later, *marks), users, second, "_b"), fit, later, single,
                      [F.expr(f"-sum(IF({rule}, _b[{i}], 0D)) AS _p{i}") for i, rule, _ in slots])
    parts = _cells(attach_in_place(dealt, films, first, "_b"), fit, later, single, left).unionByName(
        of_users.withColumn("_n", F.expr("transform(_n, x -> 0L)")))
    return [films, users, *_fit_cells(write("cells", _with_pairs(parts, dealt, fit, later)), fit, others, later, write)]


def fit_training_sets(rows: DataFrame, sets: Sequence[tuple[str, float]], lams: Sequence[float],
                      keys: Sequence[tuple[str, str]] = EFFECT_KEYS,
                      materialize: Callable[[str, DataFrame], DataFrame] | None = None,
                      outcome: str = "stars", upto: int | None = None) -> list[DataFrame]:
    """Fit the first ``upto`` effects (default: all) on several training sets at once.

    Each set is the SQL condition of its rows, and the mean that its effects start from.  The
    tables hold the key, ``n`` (rows of the key in each set) and ``b``: the effects, by set and
    within it by penalty, NULL where the set has no row with that key.

    ``materialize(name, df)`` writes a table and returns it read back; it cuts the lineage so
    each step reads the earlier tables, not their plans.
    """
    fit = TrainingSets(sets, lams, outcome)
    write = materialize or (lambda _, df: df)
    name, first = keys[0]
    tables = [write(name, fit.effects(fit.totals(rows, first), first, [f"_y{s}" for s, _ in fit.slots]))]
    if len(keys[:upto]) == 1:
        return tables
    fit.carries_effect = len(fit.lams) == 1
    carrying = carry_totals(rows, first_totals(tables[0], first, fit), first)
    if len(fit.slots) > 1:
        # Rows are narrower than their slots, so they are moved before slots are summed up.
        carrying = carrying.repartition(F.col(keys[1][1]))
    return tables + fit_later_effects(carrying, fit, keys, write, upto, rows)


def first_totals(table: DataFrame, key: str, fit: TrainingSets) -> DataFrame:
    """The totals from which a fitted table of first effects follows, or these effects."""
    if fit.carries_effect:
        return table.select(key, *[F.expr(f"b[{s}] AS _y{s}") for s in range(len(fit.rules))])
    width, lam = len(fit.lams), fit.lams[0]
    return table.select(key, *[F.expr(f"n[{s}] AS _n{s}") for s in range(len(fit.rules))], *[
        F.expr(f"b[{s * width}] * (n[{s}] + CAST({lam!r} AS DOUBLE)) AS _y{s}")
        for s in range(len(fit.rules))])


def fit_effects(fit_rows: DataFrame, mu: float, lams: Sequence[float],
                keys: Sequence[tuple[str, str]] = EFFECT_KEYS,
                materialize: Callable[[str, DataFrame], DataFrame] | None = None,
                outcome: str = "stars", upto: int | None = None) -> EffectTables:
    """Fit the sequential effects of one training set for every lam in ``lams`` at once."""
    tables = fit_training_sets(fit_rows, [("true", mu)], lams, keys, materialize, outcome, upto)
    return EffectTables(mu=mu, lams=[float(x) for x in lams], keys=tuple(keys)[:upto], tables=[
        t.withColumn("n", F.col("n")[0]) for t in tables])


def attach_effects(rows: DataFrame, model: EffectTables, upto: int | None = None) -> DataFrame:
    """Join the first ``upto`` effect tables to ``rows`` as ``b_<name>`` array columns."""
    upto = len(model.keys) if upto is None else upto
    out = rows
    for (name, key), table in list(zip(model.keys, model.tables))[:upto]:
        out = attach(out, table, key, f"b_{name}")
    return out


def grid_errors(rows: DataFrame, model: EffectTables, outcome: str = "stars"
                ) -> tuple[DataFrame, list[str]]:
    """Rows joined to all effects, and by slot the SQL text of prediction less outcome.

    Rows carry one count and one sum of their first key, from which its effect follows at every
    penalty, until they have met the effects of the second.
    """
    (_, first), *others = model.keys
    fit = TrainingSets([("true", model.mu)], model.lams, outcome)
    joined = carry_totals(rows, first_totals(
        model.tables[0].withColumn("n", F.array("n")), first, fit), first)
    for (name, key), table in zip(others, model.tables[1:]):
        joined = attach(joined, table, key, f"b_{name}")
    return joined, [f"{fit.means[0]} + {fit.first_effect(i)}" + "".join(
        f" + b_{name}[{i}]" for name, _ in others) + f" - `{outcome}`" for i in range(len(model.lams))]


def prediction(model: EffectTables, slot: int = 0, upto: int | None = None) -> Column:
    """mu plus the first ``upto`` effects at one lam slot; NULL if any key is unseen."""
    upto = len(model.keys) if upto is None else upto
    pred = F.lit(model.mu)
    for name, _ in model.keys[:upto]:
        pred = pred + F.col(f"b_{name}")[slot]
    return pred


def predict(rows: DataFrame, model: EffectTables, slot: int = 0) -> DataFrame:
    """Add ``pred`` for one lam slot of a fitted model (not clipped to the scale)."""
    names = [f"b_{n}" for n, _ in model.keys]
    return attach_effects(rows, model).withColumn("pred", prediction(model, slot)).drop(*names)


def effects_long(model: EffectTables, slot: int = 0) -> DataFrame:
    """All effect tables at one lam slot as rows (effect, key as text, n, value)."""
    parts = []
    for (name, key), table in zip(model.keys, model.tables):
        parts.append(table.select(F.lit(name).alias("effect"),
                                  F.col(key).cast("string").alias("key"),
                                  "n", F.col("b")[slot].alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
