"""Census block-group features: household ratios, distance, buckets, value band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions import bucketize, guarded_ratio, haversine_km

# City the distance feature is measured to, in degrees (Los Angeles).
CITY_LAT = 34.0522
CITY_LON = -118.2437

# Age buckets (years): <15 novo, <35 estabelecido, else maduro.
AGE_BOUNDS = (15, 35)
AGE_LABELS = ("novo", "estabelecido", "maduro")

# Income buckets (tens of thousands): <3 baixa, <5 media_baixa, <7 media_alta, else alta.
INCOME_BOUNDS = (3, 5, 7)
INCOME_LABELS = ("baixa", "media_baixa", "media_alta", "alta")

# Value bands of median_house_value; the digit prefix makes name order value order.
VALUE_BOUNDS = (100000, 150000, 200000, 300000, 400000)
VALUE_LABELS = (
    "0_ate_100k", "1_100k_a_150k", "2_150k_a_200k", "3_200k_a_300k", "4_300k_a_400k",
    "5_acima_400k",
)

NUMERIC_FEATURES = (
    "housing_median_age", "total_rooms", "total_bedrooms", "population", "households",
    "median_income", "quartos_por_household", "bedrooms_por_household",
    "pessoas_por_household", "ratio_bedrooms_rooms", "distancia_LA",
    "densidade_populacional", "tamanho_medio_household",
)
CATEGORICAL_FEATURES = ("categoria_desenvolvimento", "categoria_renda", "ocean_proximity")
LABEL_SOURCE = ("faixa_valor", "median_house_value")


def derive_features(raw: DataFrame) -> DataFrame:
    """Add ratios, distance, buckets and value band to raw block groups (one projection)."""
    return raw.withColumns({
        "quartos_por_household": guarded_ratio("total_rooms", "households"),
        "bedrooms_por_household": guarded_ratio("total_bedrooms", "households"),
        "pessoas_por_household": guarded_ratio("population", "households"),
        "ratio_bedrooms_rooms": guarded_ratio("total_bedrooms", "total_rooms"),
        "densidade_populacional": guarded_ratio("population", "total_rooms"),
        "distancia_LA": haversine_km("latitude", "longitude", CITY_LAT, CITY_LON),
        "categoria_desenvolvimento": bucketize("housing_median_age", AGE_BOUNDS, AGE_LABELS),
        "categoria_renda": bucketize("median_income", INCOME_BOUNDS, INCOME_LABELS),
        "tamanho_medio_household": guarded_ratio("population", "households"),
        "faixa_valor": bucketize("median_house_value", VALUE_BOUNDS, VALUE_LABELS),
    })


def housing_features(raw: DataFrame, keep: Sequence[str] = ("block_id",)) -> DataFrame:
    """The labelled block-group table: ``keep`` columns, 13 numeric and 3 categorical
    features, the band and the raw value; rows with a null or NaN anywhere dropped.

    The raw columns are selected before the drop, so a null that only feeds a
    bucket (where it falls into the last bucket) still removes the row.
    """
    cols = [*keep, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *LABEL_SOURCE]
    return derive_features(raw).select(*cols).dropna()


def guarded_rows(raw: DataFrame) -> DataFrame:
    """Rows whose household or room divisor is null, zero or negative."""
    def bad(c):
        return F.col(c).isNull() | (F.col(c) <= 0)

    flagged = raw.select(
        "block_id", bad("households").alias("bad_households"), bad("total_rooms").alias("bad_rooms")
    )
    return flagged.filter(F.col("bad_households") | F.col("bad_rooms"))


def frequency_index(df: DataFrame, columns: Sequence[str], value_name: str = "value",
                    count_name: str = "rows", index_name: str = "index") -> DataFrame:
    """Per column and distinct non-null value: rows and a 0-based index by frequency.

    Index 0 is the commonest value; ties go to the smaller value in code-point
    order. This is the order Spark's ``StringIndexer`` uses. The values are
    first counted (map-side combined); the window then runs per column over
    the distinct values only.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, {value_name})")
    counts = long.filter(F.col(value_name).isNotNull()).groupBy("column_name", value_name).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    order = Window.partitionBy("column_name").orderBy(F.col(count_name).desc(), F.col(value_name))
    return counts.withColumn(index_name, (F.row_number().over(order) - 1).cast("double"))
