"""Housing value-band queries and the housing feature job.

Each public query takes ``(spark, folder)`` and reads ``block_groups`` from
``folder`` with its declared schema. The ``*_SQL`` constants state the same
results in plain SQL over the raw table; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.operators import learning
from tillage.operators.housing import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    frequency_index,
    guarded_rows,
    housing_features as build_features,
)
from tillage.operators.neighbours import neighbour_means
from tillage.operators.positions import number_rows
from tillage.operators.profiling import missing_nan_zero
from tillage.operators.quantiles import grouped_quantiles
from tillage.operators.splitting import keyed_split
from tillage.operators.summaries import class_counts, class_shares, row_counts
from tillage.runtime import scratch_dir
from tillage.sources import read_csv, read_table, write_csv
from tillage.sources.schemas import BLOCK_GROUPS, HOUSING_FEATURES

SPLIT_SEED = 42
TRAIN_WEIGHT = 0.8
NEIGHBOUR_KM = 10.0
MODEL_INPUTS = (*NUMERIC_FEATURES, *[f"{c}_index" for c in CATEGORICAL_FEATURES])


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "block_groups")


def complete_block_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Raw block groups turned into the labelled feature table."""
    return build_features(_raw(spark, folder))


def housing_features(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled block-group table, incomplete rows dropped."""
    return complete_block_groups(spark, folder)


def located_blocks(raw: DataFrame) -> DataFrame:
    """Each block group once, if its coordinates and its house value are known."""
    columns = ("latitude", "longitude", "median_house_value")
    return raw.select("block_id", *columns).dropna(subset=list(columns)).dropDuplicates(["block_id"])


def housing_neighbour_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each located block group's value next to the mean value of all others within 10 km."""
    means = neighbour_means(located_blocks(_raw(spark, folder)), "median_house_value", NEIGHBOUR_KM)
    return means.select("block_id", "median_house_value", "neighbours", "neighbour_value")


def housing_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Complete block groups per value band, numbered in band order."""
    counts = class_counts(complete_block_groups(spark, folder), "faixa_valor", "block_groups")
    return number_rows(counts, [F.col("faixa_valor").asc()])


def housing_band_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each band's count and percentage of all complete block groups (1 decimal)."""
    return class_shares(complete_block_groups(spark, folder), "faixa_valor", "block_groups", "pct")


def housing_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows as loaded and after incomplete rows are dropped."""
    raw = _raw(spark, folder)
    return row_counts({"loaded": raw, "complete": build_features(raw)})


def housing_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or test side of every complete block, from its id and seed 42."""
    blocks = complete_block_groups(spark, folder).select("block_id").distinct()
    return keyed_split(blocks, "block_id", (TRAIN_WEIGHT, 1 - TRAIN_WEIGHT), SPLIT_SEED)


def housing_train_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training block groups per value band after the keyed split."""
    split = keyed_split(complete_block_groups(spark, folder), "block_id",
                        (TRAIN_WEIGHT, 1 - TRAIN_WEIGHT), SPLIT_SEED)
    train = split.filter(F.col("split") == "train")
    return class_counts(train, "faixa_valor", "block_groups")


def housing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: nulls, NaNs and zeros."""
    raw = _raw(spark, folder)
    return missing_nan_zero(raw, [c for c in raw.columns if c != "block_id"])


def housing_guarded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Block groups whose ratios fall back to 0 for a missing or non-positive divisor."""
    return guarded_rows(_raw(spark, folder))


def housing_band_by_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Complete block groups per (coast proximity as stored, value band)."""
    df = complete_block_groups(spark, folder)
    return df.groupBy("ocean_proximity", "faixa_valor").agg(F.count(F.lit(1)).alias("block_groups"))


def housing_income_value_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Complete block groups per (income bucket, value band)."""
    df = complete_block_groups(spark, folder)
    return df.groupBy("categoria_renda", "faixa_valor").agg(F.count(F.lit(1)).alias("block_groups"))


def housing_development_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per age bucket: block groups, mean house value and mean income."""
    df = complete_block_groups(spark, folder)
    return df.groupBy("categoria_desenvolvimento").agg(
        F.count(F.lit(1)).alias("block_groups"),
        F.avg("median_house_value").alias("avg_value"),
        F.avg("median_income").alias("avg_income"),
    )


def housing_category_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Index of every value of the three categorical features, commonest first."""
    return frequency_index(complete_block_groups(spark, folder), CATEGORICAL_FEATURES)


def housing_label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Class label of every value band, commonest first."""
    idx = frequency_index(complete_block_groups(spark, folder), ["faixa_valor"],
                          value_name="faixa_valor", index_name="label")
    return idx.select("faixa_valor", "rows", "label")


def housing_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete block group's 16 model inputs (as an array) and class label.

    The indexers are fitted on all complete rows here; the models fit them on
    the training split only.
    """
    df = complete_block_groups(spark, folder)
    prep = learning.preparation_pipeline(
        CATEGORICAL_FEATURES, "faixa_valor", MODEL_INPUTS
    ).fit(df)
    out = prep.transform(df)
    return out.select("block_id", vector_to_array("features").alias("features"), "label")


def housing_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of distance to the fixed city per value band."""
    return grouped_quantiles(complete_block_groups(spark, folder), ["faixa_valor"], "distancia_LA")


def housing_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table written as CSV to a new folder and read back with its schema."""
    target = scratch_dir(spark, "housing-csv")
    write_csv(complete_block_groups(spark, folder), target)
    return read_csv(spark, target, HOUSING_FEATURES)


def run_housing_feature_job(spark: SparkSession, input_path: str, output_path: str,
                            input_format: str = "parquet", multi_line: bool = False) -> None:
    """Build the feature table from raw block groups and write it as CSV, replacing ``output_path``."""
    if input_format == "csv":
        raw = read_csv(spark, input_path, BLOCK_GROUPS, multi_line)
    else:
        raw = spark.read.schema(BLOCK_GROUPS).parquet(input_path)
    write_csv(build_features(raw), output_path)


# ------------------------------------------------------ expected-result SQL

def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN {num} / {den} ELSE 0.0 END"


# Haversine to the fixed city (the second point).
_DISTANCE_SQL = """6371.0 * 2 * atan2(sqrt(least_a), sqrt(1 - least_a))"""

HOUSING_FEATURES_SQL = f"""
SELECT block_id, housing_median_age, total_rooms, total_bedrooms, population, households,
       median_income, quartos_por_household, bedrooms_por_household, pessoas_por_household,
       ratio_bedrooms_rooms, distancia_LA, densidade_populacional, tamanho_medio_household,
       categoria_desenvolvimento, categoria_renda, ocean_proximity, faixa_valor,
       median_house_value
FROM (
  SELECT *,
    {_ratio('total_rooms', 'households')} AS quartos_por_household,
    {_ratio('total_bedrooms', 'households')} AS bedrooms_por_household,
    {_ratio('population', 'households')} AS pessoas_por_household,
    {_ratio('total_bedrooms', 'total_rooms')} AS ratio_bedrooms_rooms,
    {_DISTANCE_SQL} AS distancia_LA,
    {_ratio('population', 'total_rooms')} AS densidade_populacional,
    {_ratio('population', 'households')} AS tamanho_medio_household,
    CASE WHEN housing_median_age < 15 THEN 'novo' WHEN housing_median_age < 35
         THEN 'estabelecido' ELSE 'maduro' END AS categoria_desenvolvimento,
    CASE WHEN median_income < 3 THEN 'baixa' WHEN median_income < 5 THEN 'media_baixa'
         WHEN median_income < 7 THEN 'media_alta' ELSE 'alta' END AS categoria_renda,
    CASE WHEN median_house_value < 100000 THEN '0_ate_100k'
         WHEN median_house_value < 150000 THEN '1_100k_a_150k'
         WHEN median_house_value < 200000 THEN '2_150k_a_200k'
         WHEN median_house_value < 300000 THEN '3_200k_a_300k'
         WHEN median_house_value < 400000 THEN '4_300k_a_400k'
         ELSE '5_acima_400k' END AS faixa_valor
  FROM (
    SELECT *, CASE WHEN a > 1 THEN 1.0 ELSE a END AS least_a
    FROM (
      SELECT *,
        sin((radians(34.0522) - radians(latitude)) / 2) * sin((radians(34.0522) - radians(latitude)) / 2)
        + cos(radians(latitude)) * cos(radians(34.0522))
          * (sin((radians(-118.2437) - radians(longitude)) / 2)
             * sin((radians(-118.2437) - radians(longitude)) / 2)) AS a
      FROM block_groups)))
WHERE block_id IS NOT NULL AND housing_median_age IS NOT NULL AND NOT isnan(housing_median_age)
  AND total_rooms IS NOT NULL AND NOT isnan(total_rooms)
  AND total_bedrooms IS NOT NULL AND NOT isnan(total_bedrooms)
  AND population IS NOT NULL AND NOT isnan(population)
  AND households IS NOT NULL AND NOT isnan(households)
  AND median_income IS NOT NULL AND NOT isnan(median_income)
  AND quartos_por_household IS NOT NULL AND NOT isnan(quartos_por_household)
  AND bedrooms_por_household IS NOT NULL AND NOT isnan(bedrooms_por_household)
  AND pessoas_por_household IS NOT NULL AND NOT isnan(pessoas_por_household)
  AND ratio_bedrooms_rooms IS NOT NULL AND NOT isnan(ratio_bedrooms_rooms)
  AND distancia_LA IS NOT NULL AND NOT isnan(distancia_LA)
  AND densidade_populacional IS NOT NULL AND NOT isnan(densidade_populacional)
  AND tamanho_medio_household IS NOT NULL AND NOT isnan(tamanho_medio_household)
  AND ocean_proximity IS NOT NULL
  AND median_house_value IS NOT NULL AND NOT isnan(median_house_value)
"""

HOUSING_BAND_COUNTS_SQL = f"""
SELECT faixa_valor, count(*) AS block_groups,
       CAST(row_number() OVER (ORDER BY faixa_valor) AS INTEGER) AS position
FROM ({HOUSING_FEATURES_SQL}) GROUP BY faixa_valor
"""

HOUSING_BAND_SHARES_SQL = f"""
SELECT faixa_valor, count(*) AS block_groups,
       CAST(round(CAST(CAST(count(*) * 100.0 / sum(count(*)) OVER () AS VARCHAR)
                       AS DECIMAL(38, 10)), 1) AS DOUBLE) AS pct
FROM ({HOUSING_FEATURES_SQL}) GROUP BY faixa_valor
"""

HOUSING_STAGE_COUNTS_SQL = f"""
SELECT 'loaded' AS stage, count(*) AS rows FROM block_groups
UNION ALL SELECT 'complete', count(*) FROM ({HOUSING_FEATURES_SQL})
"""

_BLOCK_SIDE_SQL = (
    "CASE WHEN substr(md5('42:' || CAST(block_id AS VARCHAR)), 1, 8) < 'cccccccd' "
    "THEN 'train' ELSE 'test' END"
)

HOUSING_SPLIT_SQL = f"""
SELECT DISTINCT block_id, {_BLOCK_SIDE_SQL} AS split FROM ({HOUSING_FEATURES_SQL})
"""

HOUSING_TRAIN_BAND_COUNTS_SQL = f"""
SELECT faixa_valor, count(*) AS block_groups FROM ({HOUSING_FEATURES_SQL})
WHERE {_BLOCK_SIDE_SQL} = 'train' GROUP BY faixa_valor
"""

HOUSING_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE isnan({c})) AS nans, count(*) FILTER (WHERE {c} = 0) AS zeros "
    "FROM block_groups"
    for c in ("longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
              "population", "households", "median_income", "median_house_value")
) + (" UNION ALL SELECT 'ocean_proximity', count(*) FILTER (WHERE ocean_proximity IS NULL), "
     "0, 0 FROM block_groups")

HOUSING_GUARDED_ROWS_SQL = """
SELECT block_id, bad_households, bad_rooms FROM (
  SELECT block_id, households IS NULL OR households <= 0 AS bad_households,
         total_rooms IS NULL OR total_rooms <= 0 AS bad_rooms
  FROM block_groups)
WHERE bad_households OR bad_rooms
"""

HOUSING_BAND_BY_PROXIMITY_SQL = f"""
SELECT ocean_proximity, faixa_valor, count(*) AS block_groups
FROM ({HOUSING_FEATURES_SQL}) GROUP BY ALL
"""

HOUSING_INCOME_VALUE_CROSSTAB_SQL = f"""
SELECT categoria_renda, faixa_valor, count(*) AS block_groups
FROM ({HOUSING_FEATURES_SQL}) GROUP BY ALL
"""

HOUSING_DEVELOPMENT_SUMMARY_SQL = f"""
SELECT categoria_desenvolvimento, count(*) AS block_groups,
       avg(median_house_value) AS avg_value, avg(median_income) AS avg_income
FROM ({HOUSING_FEATURES_SQL}) GROUP BY ALL
"""

HOUSING_CATEGORY_INDEXES_SQL = f"""
WITH f AS ({HOUSING_FEATURES_SQL}),
long AS (
  SELECT 'categoria_desenvolvimento' AS column_name, categoria_desenvolvimento AS value FROM f
  UNION ALL SELECT 'categoria_renda', categoria_renda FROM f
  UNION ALL SELECT 'ocean_proximity', ocean_proximity FROM f),
counts AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY ALL)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1
            AS DOUBLE) AS "index"
FROM counts
"""

HOUSING_LABEL_INDEX_SQL = f"""
SELECT faixa_valor, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, faixa_valor) - 1 AS DOUBLE) AS label
FROM (SELECT faixa_valor, count(*) AS rows FROM ({HOUSING_FEATURES_SQL}) GROUP BY ALL)
"""

# All pairs are compared here, which only a small table allows.
HOUSING_NEIGHBOUR_VALUES_SQL = """
WITH located AS (
  SELECT DISTINCT block_id, radians(latitude) AS phi, radians(longitude) AS lmb, median_house_value
  FROM block_groups
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND median_house_value IS NOT NULL AND NOT isnan(median_house_value))
SELECT a.block_id, a.median_house_value, count(b.block_id) AS neighbours, avg(b.median_house_value) AS neighbour_value
FROM located a LEFT JOIN located b ON a.block_id <> b.block_id
  AND 2 * 6371 * asin(sqrt(least(1, pow(sin((b.phi - a.phi) / 2), 2)
      + cos(a.phi) * cos(b.phi) * pow(sin((b.lmb - a.lmb) / 2), 2)))) <= 10
GROUP BY a.block_id, a.median_house_value
"""
