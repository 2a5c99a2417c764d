"""Per-row weather expressions: wind vectors, air density proxy, measure discovery."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gustline.functions.expressions import finite, finite_sql, quote
from gustline.sources.tables import WEATHER_KEY_COLUMNS

# Wind component pairs per source: (u column, v column, output prefix).
LDAPS_WIND_PAIRS = (
    ("heightAboveGround_10_10u", "heightAboveGround_10_10v", "wind_10m"),
    ("heightAboveGround_50_50MUmax", "heightAboveGround_50_50MVmax", "wind_50m_max"),
    ("heightAboveGround_50_50MUmin", "heightAboveGround_50_50MVmin", "wind_50m_min"),
    ("heightAboveGround_5_XBLWS", "heightAboveGround_5_YBLWS", "wind_5m_bl"),
)
GFS_WIND_PAIRS = (
    ("heightAboveGround_10_10u", "heightAboveGround_10_10v", "wind_10m"),
    ("heightAboveGround_80_u", "heightAboveGround_80_v", "wind_80m"),
    ("heightAboveGround_100_100u", "heightAboveGround_100_100v", "wind_100m"),
    ("planetaryBoundaryLayer_0_u", "planetaryBoundaryLayer_0_v", "wind_pbl"),
    ("isobaricInhPa_850_u", "isobaricInhPa_850_v", "wind_850hpa"),
    ("isobaricInhPa_700_u", "isobaricInhPa_700_v", "wind_700hpa"),
    ("isobaricInhPa_500_u", "isobaricInhPa_500_v", "wind_500hpa"),
)
WIND_PAIRS = {"ldaps": LDAPS_WIND_PAIRS, "gfs": GFS_WIND_PAIRS}

# Surface pressure and the temperature columns tried, in order, for the density proxy.
PRESSURE_COLUMN = "surface_0_sp"
TEMPERATURE_CANDIDATES = ("heightAboveGround_2_t", "heightAboveGround_2_2t", "isobaricInhPa_850_t")


def measure_columns(df: DataFrame) -> list[str]:
    """Numeric columns other than the two times, grid id and coordinates, in table order."""
    return [f.name for f in df.schema.fields
            if f.name not in WEATHER_KEY_COLUMNS and isinstance(f.dataType, NumericType)]


def wind_vector(u: str, v: str) -> dict[str, Column]:
    """Speed, its square and cube (NULL when a component is missing), and unit components (0 unless speed > 0)."""
    uc, vc = finite(u), finite(v)
    speed = F.hypot(uc, vc)
    ok = speed > 0
    return {
        "speed": speed,
        "speed2": F.pow(speed, 2),
        "speed3": F.pow(speed, 3),
        "u_unit": F.when(ok, uc / speed).otherwise(F.lit(0.0)),
        "v_unit": F.when(ok, vc / speed).otherwise(F.lit(0.0)),
    }


def _temperature(columns: list[str]) -> str | None:
    return next((name for name in TEMPERATURE_CANDIDATES if name in columns), None)


def temperature_column(df: DataFrame) -> str | None:
    """The first available temperature column; chosen once per table, never per row."""
    return _temperature(df.columns)


def air_density(df: DataFrame) -> Column | None:
    """Surface pressure over temperature (no gas constant); NULL when missing or at temperature 0."""
    temp = temperature_column(df)
    if temp is None or PRESSURE_COLUMN not in df.columns:
        return None
    t = finite(temp)
    return F.when(t != 0, finite(PRESSURE_COLUMN) / t)


def derived_measures(df: DataFrame, source: str) -> list[Column]:
    """Wind-vector features of every pair present and the density proxy, as named columns."""
    cols = []
    for u, v, prefix in WIND_PAIRS.get(source, ()):
        if u in df.columns and v in df.columns:
            cols += [c.alias(f"{prefix}_{name}") for name, c in wind_vector(u, v).items()]
    dens = air_density(df)
    if dens is not None:
        cols.append(dens.alias("air_density_proxy"))
    return cols


def derived_measures_sql(df: DataFrame, source: str) -> list[str]:
    """``derived_measures`` as SQL text, for building wide projections in one call."""
    out = []
    for u, v, prefix in WIND_PAIRS.get(source, ()):
        if u in df.columns and v in df.columns:
            uc, vc = f"({finite_sql(u)})", f"({finite_sql(v)})"
            speed = f"hypot({uc}, {vc})"
            out += [f"{speed} AS {prefix}_speed", f"pow({speed}, 2) AS {prefix}_speed2",
                    f"pow({speed}, 3) AS {prefix}_speed3",
                    f"CASE WHEN {speed} > 0 THEN {uc} / {speed} ELSE 0D END AS {prefix}_u_unit",
                    f"CASE WHEN {speed} > 0 THEN {vc} / {speed} ELSE 0D END AS {prefix}_v_unit"]
    temp = temperature_column(df)
    if temp is not None and PRESSURE_COLUMN in df.columns:
        t = f"({finite_sql(temp)})"
        out.append(f"CASE WHEN {t} <> 0 THEN ({finite_sql(PRESSURE_COLUMN)}) / {t} END AS air_density_proxy")
    return out


def derived_names(columns: list[str], source: str) -> list[str]:
    """Names of the measures that ``derived_measures_sql`` adds to a table with these columns."""
    names = [f"{prefix}_{name}" for u, v, prefix in WIND_PAIRS.get(source, ()) if u in columns and v in columns
             for name in ("speed", "speed2", "speed3", "u_unit", "v_unit")]
    return names + ["air_density_proxy"] * (_temperature(columns) is not None and PRESSURE_COLUMN in columns)


def derived_values(x: np.ndarray, columns: list[str], source: str) -> list[np.ndarray]:
    """The measures of ``derived_names`` for rows of an array with these columns, whose missing values are NaN."""
    of, out = {name: x[:, i] for i, name in enumerate(columns)}, []
    for u, v, _ in WIND_PAIRS.get(source, ()):
        if u in of and v in of:
            speed = np.hypot(of[u], of[v])
            moves = speed > 0
            over = np.where(moves, speed, 1.0)
            out += [speed, speed**2, speed**3, np.where(moves, of[u] / over, 0.0), np.where(moves, of[v] / over, 0.0)]
    temperature = _temperature(columns)
    if temperature is not None and PRESSURE_COLUMN in of:
        t = of[temperature]
        out.append(np.where(t != 0, of[PRESSURE_COLUMN] / np.where(t != 0, t, 1.0), np.nan))
    return out
