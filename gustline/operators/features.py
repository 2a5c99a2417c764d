"""Hourly weather features per metering group.

For each source the per-row measures (raw plus wind-vector and density
features) are summarised over the group's nearby cells per hour: mean, sample
standard deviation, minimum and maximum of finite values, each 0 when it comes
out missing. The two sources are aligned on (group, hour) with the forecast
lead and calendar columns. Group is a row key, so more sites add rows, not
columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.functions.calendar import CALENDAR_FEATURES, calendar_columns
from gustline.functions.expressions import finite, finite_sql, quote
from gustline.functions.weather import derived_measures_sql, derived_names, derived_values, measure_columns

STATS = ("mean", "std", "min", "max")
#: Hours of a group whose features are made at once, so that what lies between stays small.
HOURS_AT_ONCE = 2048

# Keywords selecting the 'physical' set: wind, gust, pressure, temperature, humidity, density.
PHYSICAL_KEYWORDS = ("speed", "u_unit", "v_unit", "gust", "sp", "prmsl", "_t_", "_2_t", "_2_2t", "_r_", "_q_",
                     "air_density")
# Keywords selecting the 'linear' set: wind, gust, density and pressure.
LINEAR_KEYWORDS = ("speed", "u_unit", "v_unit", "gust", "air_density", "surface_0_sp", "meanSea_0_prmsl")
# Calendar columns left out of the 'linear' set.
LINEAR_DROPPED_CALENDAR = ("year", "day")
FEATURE_SETS = ("all", "near", "physical", "linear")


def with_derived(weather: DataFrame, source: str) -> DataFrame:
    """Raw measures plus wind-vector and density features for each row."""
    return weather.selectExpr("*", *derived_measures_sql(weather, source))


def _lead(available: F.Column, prefix: str = "") -> list[F.Column]:
    lead = F.timestamp_diff("SECOND", available, F.col("forecast_kst_dtm")) / 3600.0
    return [lead.alias(f"{prefix}lead_hours"), F.hour(available).alias(f"{prefix}available_hour")]


def forecast_lead(weather: DataFrame) -> DataFrame:
    """Per forecast hour: hours since the earliest availability, and its hour of day."""
    per_hour = weather.groupBy("forecast_kst_dtm").agg(F.min("data_available_kst_dtm").alias("available"))
    return per_hour.select("forecast_kst_dtm", *_lead(F.col("available")))


def _groups_of_cells(cells: DataFrame) -> DataFrame:
    """(grid_id, groups): the groups that each cell serves."""
    return cells.filter(F.col("group_id").isNotNull()).groupBy("grid_id").agg(F.collect_set("group_id").alias("groups"))


def _statistics(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per run of rows that begins at ``starts``, and per column: ``STATS`` of its finite values, 0 where it has none."""
    known = np.isfinite(x)
    n, x = np.add.reduceat(known, starts, dtype=np.int64), np.where(known, x, np.nan)
    least, most = np.fmin.reduceat(x, starts), np.fmax.reduceat(x, starts)
    times, some = np.diff(starts, append=len(x)), np.maximum(n, 1)
    above = np.where(known, x - np.repeat(least, times, 0), 0.0)  # equal values deviate by exactly 0
    off = np.where(known, above - np.repeat(np.add.reduceat(above, starts) / some, times, 0), 0.0)
    std = np.sqrt(np.add.reduceat(off * off, starts) / np.maximum(n - 1, 1))
    mean = np.add.reduceat(np.where(known, x, 0.0), starts) / some
    return np.where(n[:, :, None] > 0, np.stack([mean, std, least, most], 2), 0.0)


def _cell_statistics(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups served by the cells in ``rows``, and per group, measure and statistic what their finite values give (0 where they give nothing)."""
    served, cell = rows["groups"].combine_chunks(), rows["grid_id"].to_numpy()
    row, group = pc.list_parent_indices(served).to_numpy(), pc.list_flatten(served).to_numpy()
    order = np.lexsort((cell[row], group))  # sums don't depend on the order in which cells arrive
    row, group = row[order], group[order]
    starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
    if not len(starts):
        return group, np.zeros((0, width, len(STATS)))
    x = pc.list_flatten(rows["values"].combine_chunks()).to_numpy(zero_copy_only=False).reshape(-1, width)[row]
    return group[starts], _statistics(x, starts)


def nearby_cell_statistics(sources: dict[str, tuple[DataFrame, DataFrame, list[str]]]) -> DataFrame:
    """Per (group, hour) that every source covers: each source's statistics over the group's cells, and when its forecast came.

    ``sources`` maps a name to weather rows, ``group_id`` and ``grid_id`` of that source's cells (many-to-many, a small dimension), and
    measures. Column ``{name}`` is an array with a struct of ``STATS`` for each measure; ``{name}_available`` is the hour's earliest
    availability over all cells. Only the rows of cells are shuffled, by hour: results are many times wider, and stay where they are made.
    """
    names, widths = list(sources), [len(measures) for _, _, measures in sources.values()]
    rows = None
    for i, (weather, cells, measures) in enumerate(sources.values()):
        if "data_available_kst_dtm" not in weather.columns:
            weather = weather.withColumn("data_available_kst_dtm", F.lit(None).cast("timestamp_ntz"))
        part = weather.join(F.broadcast(_groups_of_cells(cells)), "grid_id", "left").select(
            "forecast_kst_dtm", F.lit(i).alias("source"), "grid_id", "groups", F.col("data_available_kst_dtm").alias("available"),
            F.array(*[F.col(quote(m)).cast("double") for m in measures]).alias("values"))
        rows = part if rows is None else rows.union(part)

    def of_hour(table: pa.Table) -> pa.Table:
        parts = [table.filter(pc.equal(table["source"], i)) for i in range(len(names))]
        found = [_cell_statistics(part, width) for part, width in zip(parts, widths)]
        groups = reduce(np.intersect1d, [group for group, _ in found])
        columns = [pa.array(groups, pa.int64()), pa.repeat(table["forecast_kst_dtm"][0], len(groups))]
        for part, width, (group, stats) in zip(parts, widths, found):
            stats = stats[np.searchsorted(group, groups)].reshape(-1, len(STATS))
            offsets = pa.array(np.arange(len(groups) + 1) * width, pa.int32())
            columns += [pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in stats.T.copy()], STATS)),
                        pa.repeat(pc.min(part["available"]), len(groups))]
        return pa.table(columns, names=fields)

    fields = ["group_id", "forecast_kst_dtm", *chain(*((name, f"{name}_available") for name in names))]
    kinds = "".join(f", `{name}` array<struct<{', '.join(f'{s}: double' for s in STATS)}>>, `{name}_available` timestamp_ntz" for name in names)
    return rows.groupBy("forecast_kst_dtm").applyInArrow(of_hour, f"group_id long, forecast_kst_dtm timestamp_ntz{kinds}")


def nearby_stats_long(weather: DataFrame, cells: DataFrame, measures: list[str]) -> DataFrame:
    """Per (group, hour, measure): mean, sample std, min and max of finite values over the group's cells.

    Statistics that come out missing become 0. Returns ``measure_index`` (position in ``measures``).
    """
    found = nearby_cell_statistics({"nearby": (weather, cells, measures)})
    return found.select("group_id", "forecast_kst_dtm", F.posexplode("nearby").alias("measure_index", "s")).select(
        "group_id", "forecast_kst_dtm", "measure_index", "s.*")


def named_measure(stats: DataFrame, measures: list[str]) -> DataFrame:
    """Replace ``measure_index`` by the measure name."""
    names = F.array(*[F.lit(m) for m in measures])
    return stats.select("group_id", "forecast_kst_dtm",
                        F.element_at(names, F.col("measure_index") + 1).alias("measure"), *STATS)


def _wide(source: str, measures: list[str], prefix: str) -> list[F.Column]:
    """One ``{prefix}{measure}_{stat}`` column per measure and statistic."""
    return [F.col(source)[i][s].alias(f"{prefix}{m}_{s}") for i, m in enumerate(measures) for s in STATS]


def nearby_stats(weather: DataFrame, cells: DataFrame, measures: list[str], prefix: str = "") -> DataFrame:
    """Wide per (group, hour) statistics: one ``{prefix}{measure}_{stat}`` column per measure and statistic."""
    found = nearby_cell_statistics({"nearby": (weather, cells, measures)})
    return found.select("group_id", "forecast_kst_dtm", *_wide("nearby", measures, prefix))


def stats_to_long(wide: DataFrame, measures: list[str], prefix: str = "") -> DataFrame:
    """Unpivot wide statistics to one row per (group, hour, measure)."""
    structs = ", ".join(
        "named_struct('measure', '" + m + "', " + ", ".join(f"'{s}', {quote(prefix + m + '_' + s)}" for s in STATS) + ")"
        for m in measures)
    return wide.selectExpr("group_id", "forecast_kst_dtm", f"inline(array({structs}))")


def feature_table(sources: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per (group, hour) that every source covers: nearby statistics of raw and derived measures, leads, and the 15 calendar columns.

    ``sources`` maps a source name to ``(weather rows, group cells of that source)``.
    """
    derived = {source: (with_derived(weather, source), cells) for source, (weather, cells) in sources.items()}
    measured = {source: (weather.filter(F.col("forecast_kst_dtm").isNotNull()), cells, measure_columns(weather))
                for source, (weather, cells) in derived.items()}
    columns = []
    for source, (_, _, measures) in measured.items():
        columns += [*_wide(source, measures, f"{source}_near_"), *_lead(F.col(f"{source}_available"), f"{source}_")]
    return nearby_cell_statistics(measured).select("group_id", "forecast_kst_dtm", *columns, *calendar_columns("forecast_kst_dtm"))


def cells_of_groups(sources: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per (group, hour) that every source covers: ``cells``, from which ``features_of_cells`` makes the features of ``feature_table``.

    ``cells`` has an array for each source: lead columns and measures of one of the group's cells after the other. That takes far less
    room than features, so this is what to write and shuffle where a task needs a group's whole history.
    """
    rows, known = None, F.lit(float("nan"))
    for i, (weather, cells) in enumerate(sources.values()):
        available = F.min("data_available_kst_dtm").over(Window.partitionBy("forecast_kst_dtm"))
        part = weather.filter(F.col("forecast_kst_dtm").isNotNull()).withColumn("available", available)
        values = [F.coalesce(c.cast("double"), known) for c in (*_lead(F.col("available")), *[F.col(quote(m)) for m in measure_columns(weather)])]
        part = part.join(F.broadcast(_groups_of_cells(cells)), "grid_id").select(
            F.explode("groups").alias("group_id"), "forecast_kst_dtm", F.lit(i).alias("source"), F.named_struct(F.lit("grid_id"), "grid_id", F.lit("values"), F.array(*values)).alias("cell"))
        rows = part if rows is None else rows.union(part)
    of_source = [F.array_sort(F.collect_list(F.when(F.col("source") == i, F.col("cell")))) for i in range(len(sources))]
    found = rows.groupBy("group_id", "forecast_kst_dtm").agg(F.array(*[F.flatten(F.transform(c, lambda x: x["values"])) for c in of_source]).alias("cells"))
    return found.filter(F.forall("cells", lambda c: F.size(c) > 0))


def features_of_cells(measures: dict[str, list[str]], columns: list[str]) -> Callable[[pd.Series], np.ndarray]:
    """A function from ``cells`` of many hours, each followed by an array of the hour's calendar columns, to a row of ``columns`` per hour.

    ``measures`` lists each source's, in table order. Weather columns are missing for hours without ``cells`` (null arrays), and where not finite.
    """
    names = []
    for source, raw in measures.items():
        names += [f"{source}_near_{m}_{s}" for m in [*raw, *derived_names(raw, source)] for s in STATS] + [f"{source}_lead_hours", f"{source}_available_hour"]
    weather = [c for c in columns if c not in CALENDAR_FEATURES]
    places = np.array([names.index(c) for c in weather], int)

    def some_hours(hours: list) -> np.ndarray:
        out = np.full((len(hours), len(columns)), np.nan, np.float64)
        out[:, len(weather):] = np.stack([h[-1] for h in hours])
        covered = [i for i, h in enumerate(hours) if h[0] is not None]
        if covered:
            parts = []
            for i, (source, raw) in enumerate(measures.items()):
                cells = [hours[h][i] for h in covered]
                x = np.concatenate(cells).reshape(-1, 2 + len(raw))
                starts = np.cumsum([0, *[len(c) // x.shape[1] for c in cells[:-1]]])
                full = np.column_stack([x[:, 2:], *derived_values(x[:, 2:], raw, source)])
                parts += [_statistics(full, starts).reshape(len(covered), -1), x[starts, :2]]
            found = np.concatenate(parts, 1)[:, places]
            out[covered, :len(weather)] = np.where(np.isfinite(found), found, np.nan)
        return out

    def of_hours(cells: pd.Series) -> np.ndarray:
        hours, out = list(cells), np.empty((len(cells), len(columns)), np.float64)
        for first in range(0, len(hours), HOURS_AT_ONCE):
            out[first:first + HOURS_AT_ONCE] = some_hours(hours[first:first + HOURS_AT_ONCE])
        return out

    return of_hours


def lead_columns(columns: list[str]) -> list[str]:
    return [c for c in columns if c.endswith("_lead_hours") or c.endswith("_available_hour")]


def feature_set(columns: list[str], name: str) -> list[str]:
    """Feature names of a named set, in table order. Keywords are plain substring matches."""
    near = [c for c in columns if "_near_" in c]
    lead = lead_columns(columns)
    calendar = [c for c in columns if c in CALENDAR_FEATURES]
    if name == "all":
        chosen = set(columns)
    elif name == "near":
        chosen = set(calendar + lead + near)
    elif name == "physical":
        chosen = set(calendar + lead + [c for c in near if any(k in c for k in PHYSICAL_KEYWORDS)])
    elif name == "linear":
        chosen = set([c for c in calendar if c not in LINEAR_DROPPED_CALENDAR] + lead
                     + [c for c in near if any(k in c for k in LINEAR_KEYWORDS)])
    else:
        raise ValueError(f"unknown feature set {name}")
    return [c for c in columns if c in chosen]


def plant_layout(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """What set ``all`` knows beyond ``near``: per group, the blocks of features that it takes from its plant, in order.

    A block is a single cell that serves any group of the plant (``kind`` is the cell's source), or the nearby statistics of another group
    of the plant (``kind`` is ``near``). So the width grows with the plant, never with the fleet. ``groups`` has ``group_id`` and
    ``plant_id``, ``cells`` has ``group_id``, ``source`` and ``grid_id``.
    """
    groups = groups.select("group_id", "plant_id").distinct()
    single = cells.join(groups, "group_id").select("plant_id", F.lit(None).cast("bigint").alias("owner"), F.col("source").alias("kind"),
                                                   F.concat_ws("_g", "source", "grid_id").alias("block"))
    served = cells.groupBy("group_id").agg(F.count_distinct("source").alias("n")).filter(F.col("n") > 1)
    others = groups.join(served, "group_id").select("plant_id", F.col("group_id").alias("owner"), F.lit("near").alias("kind"),
                                                    F.concat(F.lit("group"), "group_id").alias("block"))
    blocks = groups.join(single.union(others).distinct(), "plant_id").filter("owner is null or owner <> group_id")
    return blocks.groupBy("group_id", "plant_id").agg(F.array_sort(F.collect_list(F.struct("block", "kind"))).alias("blocks"))


def plant_feature_names(layout: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    """(group_id, names): the features of each group's blocks. ``names`` lists the features of a block of each kind."""
    known = F.create_map(*[x for kind, columns in names.items() for x in (F.lit(kind), F.array(*map(F.lit, columns)))])
    of_block = lambda b: F.transform(F.element_at(known, b["kind"]), lambda n: F.concat_ws("_", b["block"], n))
    return layout.select("group_id", F.flatten(F.transform("blocks", of_block)).alias("names"))


def plant_features(layout: DataFrame, near: DataFrame, weather: dict[str, DataFrame], names: dict[str, list[str]]) -> DataFrame:
    """(group_id, forecast_kst_dtm, plant_features): the values that ``plant_feature_names`` names, null where a block has none for the hour.

    ``near`` holds nearby statistics per group and hour, ``weather`` each source's rows per cell and hour, with the columns of ``names``.
    """
    def values(kind: str) -> F.Column:
        return F.array(*[F.expr(finite_sql(c)).cast("double") for c in names[kind]]).alias("values")

    wanted = layout.select("plant_id", F.explode("blocks").alias("b")).select("plant_id", "b.block").distinct()
    parts = [near.select(F.concat(F.lit("group"), "group_id").alias("block"), "forecast_kst_dtm", values("near"))]
    parts += [rows.select(F.concat(F.lit(f"{source}_g"), "grid_id").alias("block"), "forecast_kst_dtm", values(source))
              for source, rows in weather.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    hours = rows.join(wanted, "block").groupBy("plant_id", "forecast_kst_dtm").agg(
        F.map_from_entries(F.collect_list(F.struct("block", "values"))).alias("known"))
    widths = F.create_map(*[x for kind, columns in names.items() for x in (F.lit(kind), F.lit(len(columns)))])
    nothing = lambda b: F.array_repeat(F.lit(None).cast("double"), F.element_at(widths, b["kind"]))
    blocks = F.transform("blocks", lambda b: F.coalesce(F.try_element_at("known", b["block"]), nothing(b)))
    return hours.join(layout, "plant_id").select("group_id", "forecast_kst_dtm", F.flatten(blocks).alias("plant_features"))


def grid_pivot(weather: DataFrame, source: str, cells: list[int], measures: list[str]) -> DataFrame:
    """One wide row per hour with a ``{source}_g{cell}_{measure}`` column for every cell and measure.

    ``weather`` has one row per hour and cell. The width grows with the number of cells, so this layout is opt-in. A task lays out one
    hour after the other, so it needs room for one wide row and not for those of all its hours.
    """
    known, width = np.sort(np.array(cells, np.int64)), len(measures)

    def of_hour(rows: pa.Table) -> pa.Table:
        wide, cell = np.full((len(known), width), np.nan), rows["grid_id"].to_numpy()
        values, listed = pc.list_flatten(rows["values"].combine_chunks()).to_numpy(zero_copy_only=False).reshape(-1, width), np.isin(cell, known)
        wide[np.searchsorted(known, cell[listed])] = values[listed]
        values = pa.ListArray.from_arrays(pa.array([0, wide.size], pa.int32()), pa.array(wide.ravel(), from_pandas=True))
        return pa.table([rows["forecast_kst_dtm"][:1], values], names=["forecast_kst_dtm", "values"])

    values = F.array(*[finite(m).cast("double") for m in measures]).alias("values")
    rows = weather.select("forecast_kst_dtm", "grid_id", values).groupBy("forecast_kst_dtm").applyInArrow(
        of_hour, "forecast_kst_dtm timestamp_ntz, values array<double>")
    places = {f"{source}_g{g}_{m}": i * width + j for i, g in enumerate(known) for j, m in enumerate(measures)}
    return rows.selectExpr("forecast_kst_dtm", *[f"values[{places[n]}] AS {quote(n)}" for n in sorted(places)])


def long_measures(weather: DataFrame, measures: list[str], keep: list[str]) -> DataFrame:
    """Unpivot measures to ``(keep..., measure, value)`` rows, NaN and infinities as NULL."""
    structs = ", ".join(f"named_struct('measure', '{m}', 'value', {finite_sql(m)})" for m in measures)
    return weather.selectExpr(*[quote(k) for k in keep], f"inline(array({structs}))")


def training_statistics(weather: DataFrame, measures: list[str], before, exact: bool = True, median: bool = True) -> DataFrame:
    """Per (cell, measure) over rows before ``before``: count, median, mean and population deviation.

    Without ``median`` that column is null and costs nothing.
    One wide aggregate per cell; the exact median holds one cell's training
    values of a measure in a task, which is bounded by the time span.
    """
    train = weather.filter(F.col("forecast_kst_dtm") < before)
    aggs = []
    for m in measures:
        v = finite_sql(m)
        med = f"percentile({v}, 0.5)" if exact else f"percentile_approx({v}, 0.5, 10000)"
        med = med if median else "NULL"
        aggs += [f"count({v}) AS {quote(m + '__n')}", f"CAST({med} AS DOUBLE) AS {quote(m + '__median')}",
                 f"avg({v}) AS {quote(m + '__mean')}", f"stddev_pop({v}) AS {quote(m + '__std')}"]
    sql = f"SELECT grid_id, {', '.join(aggs)} FROM {{rows}} GROUP BY grid_id"
    wide = weather.sparkSession.sql(sql, rows=train)
    structs = ", ".join(
        f"named_struct('measure', '{m}', 'n', {quote(m + '__n')}, 'median', {quote(m + '__median')}, "
        f"'mean', {quote(m + '__mean')}, 'std', {quote(m + '__std')})" for m in measures)
    return wide.selectExpr("grid_id", f"inline(array({structs}))")
