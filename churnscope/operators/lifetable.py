"""Life tables: counts, risk sets, hazards and survival per observed tenure.

A life table has one row per observed tenure ``t`` of a stratum:

``n_subs``      subscriptions with tenure exactly ``t``
``n_stopped``   those of them that stopped
``n_at_risk``   subscriptions with tenure ``>= t``
``hazard``      ``n_stopped / n_at_risk``
``survival``    product of ``1 - hazard`` over the stratum's rows *before* ``t``:
                the chance to reach ``t``, not to pass it, so a row's own stops
                show from the next observed tenure on
``end_tenure``  next observed tenure minus one; ``t + 99999`` on the last row
``n_days``      ``end_tenure - t + 1``

This is the product-limit estimator with active subscriptions censored.  The
only step that reads subscription rows is :func:`tenure_counts`, a hash
aggregate with map-side combining; everything after it runs on at most
(strata x distinct tenures) rows, partitioned by stratum.  Strata are plain
columns in ``by``, so markets, start years, cutoffs and lookback groups share
one implementation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days the last row of a curve is extended, so that any day can be looked up.
TAIL_DAYS = 100_000

LIFE_TABLE_COLUMNS = [
    "tenure",
    "n_subs",
    "n_stopped",
    "n_at_risk",
    "hazard",
    "survival",
    "end_tenure",
    "n_days",
]


def _ordered(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy("tenure")


def _before(by: Sequence[str]) -> Window:
    return _ordered(by).rowsBetween(Window.unboundedPreceding, -1)


def tenure_counts(
    eligible: DataFrame, by: Sequence[str] = (), anchor: bool = False, extra: dict[str, Column] | None = None
) -> DataFrame:
    """``n_subs`` and ``n_stopped`` per stratum and observed tenure.

    ``eligible`` carries the boolean ``stopped`` flag (see
    :func:`churnscope.operators.state.eligible_subscriptions`).  With
    ``anchor`` every stratum also gets a tenure-0 row (zero counts where no
    subscription has tenure 0), so that each curve starts at survival 1.  The
    anchor cells are produced inside the same aggregate: each row adds a
    zero-weight cell at tenure 0, which the map-side combine collapses, so the
    input is read and deduplicated once.  ``extra`` maps names to per-row
    numbers that are summed per cell as doubles (zero on anchor cells), so
    that other per-stratum totals ride along in the same pass.
    """
    by = list(by)
    extra = extra or {}
    if not anchor:
        return eligible.groupBy(*by, F.col("tenure").cast("int").alias("tenure")).agg(
            F.count(F.lit(1)).alias("n_subs"),
            F.count_if(F.col("stopped")).alias("n_stopped"),
            *[F.sum(expr.cast("double")).alias(name) for name, expr in extra.items()],
        )
    own = F.struct(
        F.col("tenure").cast("int").alias("tenure"),
        F.lit(1).alias("subs"),
        F.col("stopped").cast("int").alias("stops"),
        *[expr.cast("double").alias(name) for name, expr in extra.items()],
    )
    zero = F.struct(
        F.lit(0).alias("tenure"),
        F.lit(0).alias("subs"),
        F.lit(0).alias("stops"),
        *[F.lit(0.0).alias(name) for name in extra],
    )
    cells = F.when(F.col("tenure") == 0, F.array(own)).otherwise(F.array(own, zero))
    return (
        eligible.select(*by, F.inline(cells))
        .groupBy(*by, "tenure")
        .agg(
            F.sum("subs").cast("long").alias("n_subs"),
            F.sum("stops").cast("long").alias("n_stopped"),
            *[F.sum(name).alias(name) for name in extra],
        )
    )


def with_anchor_rows(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a tenure-0 row with zero counts to every stratum of ``counts`` that
    lacks one.  Meant for counts that are already small and materialised; when
    counting subscriptions use ``tenure_counts(..., anchor=True)`` instead,
    which needs no second pass over the input."""
    by = list(by)
    anchors = (
        counts.groupBy(*by)
        .agg(F.min("tenure").alias("_first"))
        .filter(F.col("_first") > 0)
        .select(
            *by,
            F.lit(0).alias("tenure"),
            F.lit(0).cast("long").alias("n_subs"),
            F.lit(0).cast("long").alias("n_stopped"),
        )
    )
    return counts.unionByName(anchors)


def tenure_intervals(counts: DataFrame, by: Sequence[str] = (), tail_days: int = TAIL_DAYS) -> DataFrame:
    """Add ``end_tenure`` and ``n_days``: each row covers the days up to the
    next observed tenure of its stratum, and the last row ``tail_days`` days."""
    w = _ordered(list(by))
    end = F.coalesce(F.lead("tenure").over(w) - 1, F.col("tenure") + (tail_days - 1))
    return counts.withColumn("end_tenure", end.cast("int")).withColumn(
        "n_days", (F.col("end_tenure") - F.col("tenure") + 1).cast("int")
    )


def population_at_risk(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n_at_risk``, the stratum's subscriptions with tenure ``>= t``.

    Computed as the stratum total minus a prefix sum, which Spark evaluates in
    one pass; a frame running from the current row to the end would be
    re-evaluated per row.
    """
    by = list(by)
    whole = _ordered(by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("n_subs").over(_before(by)), F.lit(0))
    return counts.withColumn("n_at_risk", (F.sum("n_subs").over(whole) - before).cast("long"))


def hazard_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """:func:`population_at_risk` plus ``hazard``, null when nobody is at risk."""
    return population_at_risk(counts, by).withColumn(
        "hazard", F.try_divide(F.col("n_stopped").cast("double"), F.col("n_at_risk"))
    )


def with_survival(hazards: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``survival``: the product of ``1 - hazard`` over earlier rows, 1 on
    the first row."""
    product = F.product(F.lit(1.0) - F.col("hazard")).over(_before(list(by)))
    return hazards.withColumn("survival", F.coalesce(product, F.lit(1.0)))


def life_table_from_counts(
    counts: DataFrame, by: Sequence[str] = (), tail_days: int = TAIL_DAYS, keep: Sequence[str] = ()
) -> DataFrame:
    """The full life table from per-tenure counts (:func:`tenure_counts`),
    taken as they are: anchor rows must already be present if wanted.
    Columns named in ``keep`` are carried through."""
    by = list(by)
    table = with_survival(hazard_curve(tenure_intervals(counts, by, tail_days), by), by)
    return table.select(*by, *LIFE_TABLE_COLUMNS, *keep)


def life_table(eligible: DataFrame, by: Sequence[str] = (), anchor: bool = True, tail_days: int = TAIL_DAYS) -> DataFrame:
    """The life table of ``eligible`` subscriptions, per stratum ``by``.

    With ``by`` empty the windows run in a single partition, which holds at
    most one row per distinct tenure (about a thousand for three years of
    starts), so this stays cheap at any input size.
    """
    return life_table_from_counts(tenure_counts(eligible, by, anchor), by, tail_days)


def life_table_head(table: DataFrame, by: Sequence[str] = (), n: int = 10) -> DataFrame:
    """The first ``n`` rows in stratum and tenure order (a top-k, not a scan)."""
    return table.orderBy(*by, "tenure").limit(n)
