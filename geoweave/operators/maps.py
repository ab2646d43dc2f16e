"""Map-ready features: GeoJSON text with popup labels and colour classes.

Each feature is built by ``to_json`` over a struct, row by row in the JVM, and
written as one GeoJSON Feature per line, which web-map tools load directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Five-step sequential colour ramp (light yellow to dark red) for classed values.
SEQUENTIAL_5 = ["#ffffb2", "#fecc5c", "#fd8d3c", "#f03b20", "#bd0026"]

# Colour for features whose value is missing.
MISSING_COLOUR = "#bdbdbd"


def class_colour(cls: Column, palette: list[str] | None = None) -> Column:
    """Palette colour of a 1-based class; the missing colour for null."""
    palette = palette or SEQUENTIAL_5
    arr = F.array(*[F.lit(c) for c in palette])
    idx = F.least(F.greatest(cls, F.lit(1)), F.lit(len(palette)))
    return F.when(cls.isNotNull(), F.get(arr, idx - 1)).otherwise(F.lit(MISSING_COLOUR))


def polygon_geometry(shape: Column) -> Column:
    """GeoJSON text of an array of pieces, each an outline and its holes: a Polygon if there is one, else a MultiPolygon."""
    coords = F.transform(shape, lambda piece: F.transform(
        piece, lambda r: F.transform(r, lambda p: F.array(p["x"], p["y"]))))
    one = F.struct(F.lit("Polygon").alias("type"), F.get(coords, 0).alias("coordinates"))
    many = F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates"))
    return F.when(F.size(shape) == 1, F.to_json(one)).when(F.size(shape) > 1, F.to_json(many))


def point_geometry(lon: Column, lat: Column) -> Column:
    ok = lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
    return F.when(ok, F.to_json(F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))))


def features(df: DataFrame, layer: str, id_col: str, geometry: Column, popup: Column,
             colour: Column, props: list[str]) -> DataFrame:
    """One GeoJSON Feature per row: geometry (GeoJSON text or null), popup label, colour and chosen properties."""
    properties = F.struct(F.col(id_col).alias("id"), popup.alias("popup"), colour.alias("colour"),
                          *[F.col(p) for p in props])
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), F.coalesce(geometry, F.lit("null")), F.lit(',"properties":'),
                       F.to_json(properties, {"ignoreNullFields": "false"}), F.lit("}"))
    return df.select(F.lit(layer).alias("layer"), F.col(id_col).cast("long").alias("id"),
                     colour.alias("colour"), feature.alias("feature"))
