"""Late-delivery queries over an order book.

Each public function takes ``(spark, folder)``, reads the order tables of
``folder`` with their declared schemas and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillage.functions import iso_date
from tillage.operators.deliveries import (
    LINE_FEATURE_COLUMNS,
    ORDER_FEATURES,
    fate_counts,
    line_features,
    order_features,
)
from tillage.operators.duplicates import repeated_keys
from tillage.operators.profiling import date_text_quality
from tillage.operators.quantiles import grouped_quantiles
from tillage.operators.splitting import keyed_split
from tillage.operators.summaries import class_counts, rate_by, stack_counts
from tillage.operators.versions import merge_versions
from tillage.runtime import scratch_dir
from tillage.sources import read_csv, read_table, read_tbl, write_csv, write_tbl
from tillage.sources.schemas import ORDER_LINES

SPLIT_SEED = 42
TRAIN_WEIGHT = 0.8


def order_tables(spark: SparkSession, folder: str):
    """The four order-book tables used by the late-delivery jobs."""
    return (
        read_table(spark, folder, "order_lines"),
        read_table(spark, folder, "purchase_orders"),
        read_table(spark, folder, "supplier_accounts"),
        read_table(spark, folder, "customer_accounts"),
    )


def usable_lines(spark: SparkSession, folder: str, carry=(), order_carry=()) -> DataFrame:
    """Usable joined lines with their nation keys and order date (see ``line_features``)."""
    return line_features(*order_tables(spark, folder), carry=carry, order_carry=order_carry)


def labelled_orders(spark: SparkSession, folder: str, carry=()) -> DataFrame:
    """The labelled per-order table, optionally with per-order columns such as ``o_custkey``.

    Lines are aggregated per order before the order join (see ``order_features``).
    """
    return order_features(*order_tables(spark, folder), carry=carry)


# ---------------------------------------------------------------- line level

def late_line_features(spark: SparkSession, folder: str) -> DataFrame:
    """Usable order lines with lateness, cross-border flag and promised lead time."""
    return usable_lines(spark, folder).select(*LINE_FEATURE_COLUMNS)


def late_order_join_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Lines counted by the first reason they are lost in the joins, or ``kept``."""
    return fate_counts(*order_tables(spark, folder))


def late_order_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, joined, usable, and orders labelled."""
    tables = order_tables(spark, folder)
    fates = fate_counts(*tables)
    zero = F.lit(0).cast("long")

    def lines(*reasons: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("reason").isin(*reasons), F.col("lines"))), zero)

    line_stages = fates.agg(
        F.coalesce(F.sum("lines"), zero).alias("lines_loaded"),
        lines("incomplete", "kept").alias("lines_joined"),
        lines("kept").alias("lines_usable"),
    )
    stacked = stack_counts(
        line_stages,
        {s: s for s in ("lines_loaded", "lines_joined", "lines_usable")},
        "stage", "rows",
    )
    orders = order_features(*tables).agg(F.count(F.lit(1)).alias("rows"))
    return stacked.unionByName(orders.select(F.lit("orders").alias("stage"), "rows"))


def late_rate_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Late share of usable lines per promised lead time in days."""
    return rate_by(usable_lines(spark, folder), ["expected_lead_time"], "is_late")


def late_rate_by_ship_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Late share of usable lines per shipping mode as stored."""
    lines = usable_lines(spark, folder, carry=("l_shipmode",))
    return rate_by(lines, ["l_shipmode"], "is_late")


def late_rate_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Late share of usable lines per order priority as stored.

    Priority is recorded on every order but is not a model input; a clear
    difference in late share here makes it a candidate feature.
    """
    lines = usable_lines(spark, folder, order_carry=("o_orderpriority",))
    return rate_by(lines, ["o_orderpriority"], "is_late")


def late_rate_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Late share of usable lines per (supplier nation, customer nation) name pair.

    Lines are first reduced to one row per nation-key pair; names are then
    attached to those few rows (an unknown key gives a null name) and pairs
    that share names are added up.
    """
    lines = usable_lines(spark, folder)
    per_keys = lines.groupBy("s_nationkey", "c_nationkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("is_late").cast("long").alias("late_lines")
    )
    nations = read_table(spark, folder, "nation_codes").select("n_nationkey", "n_name")
    sup = nations.withColumnsRenamed({"n_nationkey": "sk", "n_name": "supplier_nation"})
    cus = nations.withColumnsRenamed({"n_nationkey": "ck", "n_name": "customer_nation"})
    named = per_keys.join(sup, per_keys["s_nationkey"] == sup["sk"], "left").join(
        cus, per_keys["c_nationkey"] == cus["ck"], "left"
    )
    out = named.groupBy("supplier_nation", "customer_nation").agg(
        F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines")
    )
    return out.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def supplier_late_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: usable lines, late lines, late share and mean promised lead time."""
    return rate_by(
        usable_lines(spark, folder), ["l_suppkey"], "is_late",
        extra={"avg_expected_lead_time": F.avg("expected_lead_time")},
    )


def late_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of promised lead time for late and on-time lines."""
    return grouped_quantiles(usable_lines(spark, folder), ["is_late"], "expected_lead_time")


def merged_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current, undecided) order lines: of re-sent versions, the one with the latest readable receipt date counts."""
    return merge_versions(lines, ("l_orderkey", "l_linenumber"), iso_date("l_receiptdate"))


def current_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per (order, line number), without the lines whose version can't be decided."""
    return merged_lines(read_table(spark, folder, "order_lines"))[0]


def run_merge_lines_job(spark: SparkSession, input_folder: str, output_folder: str, input_format: str = "parquet") -> None:
    """Write the merged ``order_lines`` under ``output_folder``, ready to be read as such a table.

    ``order_lines.parquet/`` gets the current lines and ``quarantine/`` every version of the undecided ones, as
    comma-separated text. Each folder is replaced.
    """
    out, path = output_folder.rstrip("/"), f"{input_folder.rstrip('/')}/order_lines.{input_format}"
    read = {"tbl": read_tbl, "csv": read_csv}.get(input_format)
    lines = read(spark, path, ORDER_LINES) if read else read_table(spark, input_folder, "order_lines")
    current, undecided = merged_lines(lines)
    current.write.mode("overwrite").parquet(f"{out}/order_lines.parquet")
    write_csv(undecided, f"{out}/quarantine")


# --------------------------------------------------------------- order level

def late_order_features(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled per-order table for late-delivery prediction."""
    return labelled_orders(spark, folder)


def late_order_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Late and on-time orders."""
    return class_counts(labelled_orders(spark, folder), "is_late", "orders")


def customer_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: labelled orders and late ones."""
    orders = labelled_orders(spark, folder, carry=("o_custkey",))
    return orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_late").cast("long").alias("late_orders")
    )


def monthly_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month of the order date: labelled orders, late ones and their share."""
    orders = labelled_orders(spark, folder, carry=("o_orderdate",))
    per_month = orders.groupBy(F.trunc("o_orderdate", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_late").cast("long").alias("late_orders")
    )
    return per_month.withColumn("late_share", F.col("late_orders") / F.col("orders"))


def late_order_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each model feature for late and for on-time orders."""
    orders = labelled_orders(spark, folder)
    return orders.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.avg(c).alias(f"mean_{c}") for c in ORDER_FEATURES],
    )


def late_order_majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of always answering the commoner class (0 on a tie).

    Without labelled orders both scores are null.
    """
    orders = labelled_orders(spark, folder)
    counts = orders.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_late") == 1).alias("n1")
    )
    n0 = F.col("n") - F.col("n1")
    p = F.try_divide(F.greatest(F.col("n1"), n0), F.col("n"))
    return counts.select(
        F.when(F.col("n1") > n0, 1).otherwise(0).alias("majority"),
        p.alias("accuracy"),
        (p * 2 * p / (1 + p)).alias("f1"),
    )


def _feature_aucs(spark: SparkSession, folder: str, bins: int) -> DataFrame:
    """ROC area of each model feature as a late score; null if a class is empty.

    Spark's binary evaluator groups equal scores and sorts them across the
    cluster; ``bins=0`` keeps every distinct score (exact, ties count half),
    otherwise at most ``bins`` thresholds are used.
    """
    orders = labelled_orders(spark, folder).select(
        *ORDER_FEATURES, F.col("is_late").cast("double").alias("label")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n1, n = orders.agg(F.count_if(F.col("label") == 1.0), F.count(F.lit(1))).first()
        rows = []
        for feature in ORDER_FEATURES:
            if n1 == 0 or n1 == n:
                rows.append((feature, None))
                continue
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=feature, labelCol="label",
                metricName="areaUnderROC", numBins=bins,
            )
            rows.append((feature, float(evaluator.evaluate(orders))))
    finally:
        orders.unpersist()
    return spark.createDataFrame(rows, "feature string, auc double")


def late_order_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of each feature taken alone as a late score."""
    return _feature_aucs(spark, folder, bins=0)


def late_order_feature_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of each feature from at most 1000 score thresholds."""
    return _feature_aucs(spark, folder, bins=1000)


def late_order_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or test side of every labelled order, from its key and seed 42."""
    orders = labelled_orders(spark, folder)
    return keyed_split(orders, "o_orderkey", (TRAIN_WEIGHT, 1 - TRAIN_WEIGHT), SPLIT_SEED).select(
        "o_orderkey", "split"
    )


def late_order_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and late orders on each side of the split."""
    orders = keyed_split(labelled_orders(spark, folder), "o_orderkey",
                         (TRAIN_WEIGHT, 1 - TRAIN_WEIGHT), SPLIT_SEED)
    return orders.groupBy("split").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_late").cast("long").alias("late_orders")
    )


# ------------------------------------------------------------ raw-data checks

def order_line_date_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unreadable date texts of lines and orders."""
    lines, orders, _, _ = order_tables(spark, folder)
    line_dates = date_text_quality(lines, ["l_shipdate", "l_commitdate", "l_receiptdate"], iso_date)
    order_dates = date_text_quality(orders, ["o_orderdate"], iso_date)
    return line_dates.unionByName(order_dates)


def repeated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(order, line number) pairs delivered more than once, with distinct versions."""
    lines = read_table(spark, folder, "order_lines")
    return repeated_keys(lines, ["l_orderkey", "l_linenumber"])


def order_lines_tbl_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines written as ``.tbl`` text to a new folder and read back by position."""
    lines = read_table(spark, folder, "order_lines")
    target = scratch_dir(spark, "order-lines-tbl")
    write_tbl(lines, target)
    return read_tbl(spark, target, ORDER_LINES)


# ------------------------------------------------------ expected-result SQL

# Usable lines: inner joins, strict YYYY-MM-DD dates, null drops.
USABLE_LINES_SQL = """
SELECT o.o_orderkey, l.l_linenumber, l.l_suppkey, o.o_custkey, l.l_quantity,
       CAST(l.commit_d - o.order_d AS INTEGER) AS expected_lead_time,
       CASE WHEN s.s_nationkey = c.c_nationkey THEN 0 ELSE 1 END AS logistic_distance,
       CAST(l.receipt_d > l.commit_d AS INTEGER) AS is_late,
       l.l_shipmode, o.o_orderpriority, s.s_nationkey, c.c_nationkey,
       o.order_d AS o_orderdate
FROM (SELECT *,
        CASE WHEN regexp_full_match(l_commitdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(l_commitdate AS DATE) END AS commit_d,
        CASE WHEN regexp_full_match(l_receiptdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(l_receiptdate AS DATE) END AS receipt_d
      FROM order_lines) l
JOIN (SELECT *,
        CASE WHEN regexp_full_match(o_orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(o_orderdate AS DATE) END AS order_d
      FROM purchase_orders) o ON l.l_orderkey = o.o_orderkey
JOIN supplier_accounts s ON l.l_suppkey = s.s_suppkey
JOIN customer_accounts c ON o.o_custkey = c.c_custkey
WHERE o.order_d IS NOT NULL AND l.commit_d IS NOT NULL AND l.receipt_d IS NOT NULL
  AND l.l_quantity IS NOT NULL AND s.s_nationkey IS NOT NULL AND c.c_nationkey IS NOT NULL
"""

LATE_LINE_FEATURES_SQL = f"""
SELECT o_orderkey, l_linenumber, l_suppkey, o_custkey, l_quantity, expected_lead_time,
       logistic_distance, is_late
FROM ({USABLE_LINES_SQL})
"""

LABELLED_ORDERS_SQL = f"""
SELECT o_orderkey, sum(l_quantity) AS total_volume,
       avg(expected_lead_time) AS avg_expected_lead_time,
       avg(logistic_distance) AS avg_logistic_distance,
       avg(is_late) AS late_ratio,
       CAST(avg(is_late) > 0.5 AS INTEGER) AS is_late,
       max(o_custkey) AS o_custkey, max(o_orderdate) AS o_orderdate
FROM ({USABLE_LINES_SQL})
GROUP BY o_orderkey
"""

LATE_ORDER_FEATURES_SQL = f"""
SELECT o_orderkey, total_volume, avg_expected_lead_time, avg_logistic_distance,
       late_ratio, is_late
FROM ({LABELLED_ORDERS_SQL})
"""

LATE_ORDER_CLASS_COUNTS_SQL = f"""
SELECT is_late, count(*) AS orders FROM ({LABELLED_ORDERS_SQL}) GROUP BY is_late
"""

LINE_FATES_SQL = """
SELECT CASE
  WHEN o.o_orderkey IS NULL THEN 'no_order'
  WHEN s.s_suppkey IS NULL THEN 'no_supplier'
  WHEN c.c_custkey IS NULL THEN 'no_customer'
  WHEN o.order_d IS NULL OR l.commit_d IS NULL OR l.receipt_d IS NULL
       OR l.l_quantity IS NULL OR s.s_nationkey IS NULL OR c.c_nationkey IS NULL
    THEN 'incomplete'
  ELSE 'kept' END AS reason
FROM (SELECT *,
        CASE WHEN regexp_full_match(l_commitdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(l_commitdate AS DATE) END AS commit_d,
        CASE WHEN regexp_full_match(l_receiptdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(l_receiptdate AS DATE) END AS receipt_d
      FROM order_lines) l
LEFT JOIN (SELECT *,
        CASE WHEN regexp_full_match(o_orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(o_orderdate AS DATE) END AS order_d
      FROM purchase_orders) o ON l.l_orderkey = o.o_orderkey
LEFT JOIN supplier_accounts s ON l.l_suppkey = s.s_suppkey
LEFT JOIN customer_accounts c ON o.o_custkey = c.c_custkey
"""

LATE_ORDER_JOIN_LOSSES_SQL = f"""
SELECT reason, count(*) AS lines FROM ({LINE_FATES_SQL}) GROUP BY reason
"""

LATE_ORDER_STAGE_COUNTS_SQL = f"""
SELECT 'lines_loaded' AS stage, count(*) AS rows FROM ({LINE_FATES_SQL})
UNION ALL
SELECT 'lines_joined', count(*) FILTER (WHERE reason IN ('incomplete', 'kept'))
FROM ({LINE_FATES_SQL})
UNION ALL
SELECT 'lines_usable', count(*) FILTER (WHERE reason = 'kept') FROM ({LINE_FATES_SQL})
UNION ALL
SELECT 'orders', count(*) FROM ({LABELLED_ORDERS_SQL})
"""

LATE_RATE_BY_LEAD_TIME_SQL = f"""
SELECT expected_lead_time, count(*) AS lines, CAST(sum(is_late) AS BIGINT) AS late_lines,
       sum(is_late) / count(*) AS late_share
FROM ({USABLE_LINES_SQL}) GROUP BY expected_lead_time
"""

LATE_RATE_BY_SHIP_MODE_SQL = f"""
SELECT l_shipmode, count(*) AS lines, CAST(sum(is_late) AS BIGINT) AS late_lines,
       sum(is_late) / count(*) AS late_share
FROM ({USABLE_LINES_SQL}) GROUP BY l_shipmode
"""

LATE_RATE_BY_PRIORITY_SQL = f"""
SELECT o_orderpriority, count(*) AS lines, CAST(sum(is_late) AS BIGINT) AS late_lines,
       sum(is_late) / count(*) AS late_share
FROM ({USABLE_LINES_SQL}) GROUP BY o_orderpriority
"""

LATE_RATE_BY_ROUTE_SQL = f"""
SELECT sn.n_name AS supplier_nation, cn.n_name AS customer_nation, count(*) AS lines,
       CAST(sum(is_late) AS BIGINT) AS late_lines, sum(is_late) / count(*) AS late_share
FROM ({USABLE_LINES_SQL}) u
LEFT JOIN nation_codes sn ON u.s_nationkey = sn.n_nationkey
LEFT JOIN nation_codes cn ON u.c_nationkey = cn.n_nationkey
GROUP BY sn.n_name, cn.n_name
"""

SUPPLIER_LATE_RATES_SQL = f"""
SELECT l_suppkey, count(*) AS lines, CAST(sum(is_late) AS BIGINT) AS late_lines,
       sum(is_late) / count(*) AS late_share, avg(expected_lead_time) AS avg_expected_lead_time
FROM ({USABLE_LINES_SQL}) GROUP BY l_suppkey
"""

CUSTOMER_LATE_ORDERS_SQL = f"""
SELECT o_custkey, count(*) AS orders, CAST(sum(is_late) AS BIGINT) AS late_orders
FROM ({LABELLED_ORDERS_SQL}) GROUP BY o_custkey
"""

MONTHLY_LATE_RATE_SQL = f"""
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, count(*) AS orders,
       CAST(sum(is_late) AS BIGINT) AS late_orders, sum(is_late) / count(*) AS late_share
FROM ({LABELLED_ORDERS_SQL}) GROUP BY 1
"""

LATE_ORDER_FEATURE_PROFILE_SQL = f"""
SELECT is_late, count(*) AS orders, avg(total_volume) AS mean_total_volume,
       avg(avg_expected_lead_time) AS mean_avg_expected_lead_time,
       avg(avg_logistic_distance) AS mean_avg_logistic_distance
FROM ({LABELLED_ORDERS_SQL}) GROUP BY is_late
"""

LATE_ORDER_MAJORITY_BASELINE_SQL = f"""
SELECT CASE WHEN n1 > n - n1 THEN 1 ELSE 0 END AS majority,
       greatest(n1, n - n1) / n AS accuracy,
       (greatest(n1, n - n1) / n) * 2 * (greatest(n1, n - n1) / n)
         / (1 + greatest(n1, n - n1) / n) AS f1
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE is_late = 1) AS n1
      FROM ({LABELLED_ORDERS_SQL}))
"""

# Mann-Whitney statistic per feature: mid-ranks of late orders, ties count half.
LATE_ORDER_FEATURE_AUC_SQL = f"""
WITH o AS ({LABELLED_ORDERS_SQL}),
long AS (
  SELECT 'total_volume' AS feature, total_volume AS v, is_late FROM o
  UNION ALL SELECT 'avg_expected_lead_time', avg_expected_lead_time, is_late FROM o
  UNION ALL SELECT 'avg_logistic_distance', avg_logistic_distance, is_late FROM o),
ranked AS (
  SELECT feature, is_late,
         (rank() OVER (PARTITION BY feature ORDER BY v)
          + count(*) OVER (PARTITION BY feature, v) - 1 + rank() OVER (PARTITION BY feature ORDER BY v)
         ) / 2.0 AS midrank
  FROM long)
SELECT feature,
       CASE WHEN count(*) FILTER (WHERE is_late = 1) = 0
              OR count(*) FILTER (WHERE is_late = 0) = 0 THEN NULL
            ELSE (sum(midrank) FILTER (WHERE is_late = 1)
                  - count(*) FILTER (WHERE is_late = 1) * (count(*) FILTER (WHERE is_late = 1) + 1) / 2.0)
                 / (count(*) FILTER (WHERE is_late = 1) * count(*) FILTER (WHERE is_late = 0))
       END AS auc
FROM ranked GROUP BY feature
"""

SPLIT_SIDE_SQL_TEMPLATE = (
    "CASE WHEN substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) < '{bound}' "
    "THEN 'train' ELSE 'test' END"
)

LATE_ORDER_SPLIT_SQL = f"""
SELECT o_orderkey,
       {SPLIT_SIDE_SQL_TEMPLATE.format(seed=42, key='o_orderkey', bound='cccccccd')} AS split
FROM ({LABELLED_ORDERS_SQL})
"""

LATE_ORDER_SPLIT_COUNTS_SQL = f"""
SELECT {SPLIT_SIDE_SQL_TEMPLATE.format(seed=42, key='o_orderkey', bound='cccccccd')} AS split,
       count(*) AS orders, CAST(sum(is_late) AS BIGINT) AS late_orders
FROM ({LABELLED_ORDERS_SQL}) GROUP BY 1
"""

ORDER_LINE_DATE_QUALITY_SQL = """
WITH l AS (SELECT * FROM order_lines), o AS (SELECT * FROM purchase_orders)
SELECT 'l_shipdate' AS date_column, count(*) AS rows,
       count(*) FILTER (WHERE l_shipdate IS NULL) AS null_text,
       count(*) FILTER (WHERE l_shipdate IS NOT NULL AND NOT coalesce(
         regexp_full_match(l_shipdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_cast(l_shipdate AS DATE) IS NOT NULL, false)) AS unreadable FROM l
UNION ALL
SELECT 'l_commitdate', count(*), count(*) FILTER (WHERE l_commitdate IS NULL),
       count(*) FILTER (WHERE l_commitdate IS NOT NULL AND NOT coalesce(
         regexp_full_match(l_commitdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_cast(l_commitdate AS DATE) IS NOT NULL, false)) FROM l
UNION ALL
SELECT 'l_receiptdate', count(*), count(*) FILTER (WHERE l_receiptdate IS NULL),
       count(*) FILTER (WHERE l_receiptdate IS NOT NULL AND NOT coalesce(
         regexp_full_match(l_receiptdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_cast(l_receiptdate AS DATE) IS NOT NULL, false)) FROM l
UNION ALL
SELECT 'o_orderdate', count(*), count(*) FILTER (WHERE o_orderdate IS NULL),
       count(*) FILTER (WHERE o_orderdate IS NOT NULL AND NOT coalesce(
         regexp_full_match(o_orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_cast(o_orderdate AS DATE) IS NOT NULL, false)) FROM o
"""

REPEATED_ORDER_LINES_SQL = """
SELECT l_orderkey, l_linenumber, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT l_orderkey, l_linenumber, count(*) AS copies
      FROM order_lines
      GROUP BY l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice,
               l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate,
               l_receiptdate, l_shipinstruct, l_shipmode, l_comment) AS d
GROUP BY l_orderkey, l_linenumber
HAVING sum(copies) >= 2
"""

CURRENT_ORDER_LINES_SQL = """
WITH versions AS (
  SELECT *, CASE WHEN regexp_full_match(l_receiptdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_cast(l_receiptdate AS DATE) END AS receipt_d
  FROM (SELECT DISTINCT * FROM order_lines)),
ranked AS (
  SELECT *, count(*) OVER pair AS versions, max(receipt_d) OVER pair AS last_d,
         count(*) OVER (PARTITION BY l_orderkey, l_linenumber, receipt_d) AS sharing
  FROM versions WINDOW pair AS (PARTITION BY l_orderkey, l_linenumber))
SELECT * EXCLUDE (receipt_d, last_d, sharing)
FROM ranked WHERE versions = 1 OR (receipt_d = last_d AND sharing = 1)
"""
