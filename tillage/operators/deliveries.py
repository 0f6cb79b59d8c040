"""Order-book operators: per-line delivery features and the per-order table.

Join plan. Lines are by far the largest input (about four per order). The
line table is joined to suppliers first, then to orders already joined to
their customers. Spark broadcasts a side only when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks with
runtime sizes); otherwise it shuffles both sides and AQE splits the
partitions of hot keys (one supplier may hold a tenth of all lines, one
customer a few percent of orders). The last join is on the order key, which
is also the key of the per-order aggregation, so the rollup reuses that
partitioning and needs no further shuffle.

Null drops come before the joins: every dropped value belongs to one input,
so filtering the inputs is the same as filtering the joined rows, and the
joins get smaller inputs.

The per-order table (``order_features``) and the join-loss counts
(``fate_counts``) go one step further. Lines are combined map-side right after
the supplier join, per order and supplier nation or per order, so a few rows per
order, however many lines it has, are shuffled and meet the orders. ``line_features`` with ``order_rollup`` gives
the same per-order table from joined lines; the streaming job uses it, with
the order and supplier sides prepared once (``order_side``, ``supplier_side``,
``lines_with_sides``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions import after_flag, iso_date, mismatch_flag, threshold_label

# Per-order model features, in the order the models take them.
ORDER_FEATURES = ("total_volume", "avg_expected_lead_time", "avg_logistic_distance")

LINE_FEATURE_COLUMNS = (
    "o_orderkey", "l_linenumber", "l_suppkey", "o_custkey", "l_quantity",
    "expected_lead_time", "logistic_distance", "is_late",
)


def _orders_with_customers(orders: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    o = orders.select("o_orderkey", "o_custkey", iso_date("o_orderdate").alias("o_orderdate"))
    c = customers.select("c_custkey", "c_nationkey")
    return o.join(c, o["o_custkey"] == c["c_custkey"], how)


def _dated_lines(lines: DataFrame, carry: Sequence[str]) -> DataFrame:
    return lines.select(
        "l_orderkey", "l_suppkey", "l_linenumber", "l_quantity",
        iso_date("l_commitdate").alias("l_commitdate"),
        iso_date("l_receiptdate").alias("l_receiptdate"),
        *carry,
    )


def _line_derivations() -> dict[str, Column]:
    return {
        "expected_lead_time": F.datediff("l_commitdate", "o_orderdate"),
        "logistic_distance": mismatch_flag("s_nationkey", "c_nationkey"),
        "is_late": after_flag("l_receiptdate", "l_commitdate"),
    }


def joined_lines(lines: DataFrame, orders: DataFrame, suppliers: DataFrame,
                 customers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Lines with their order, supplier and customer (inner joins), dates read, before drops."""
    s = suppliers.select("s_suppkey", "s_nationkey")
    l = _dated_lines(lines, carry)
    oc = _orders_with_customers(orders, customers, "inner")
    with_supplier = l.join(s, l["l_suppkey"] == s["s_suppkey"], "inner")
    return with_supplier.join(oc, with_supplier["l_orderkey"] == oc["o_orderkey"], "inner")


def order_side(orders: DataFrame, customers: DataFrame,
               order_carry: Sequence[str] = ()) -> DataFrame:
    """Usable orders joined to their customer's nation: order date read, nulls dropped."""
    o = orders.select("o_orderkey", "o_custkey", iso_date("o_orderdate").alias("o_orderdate"),
                      *order_carry)
    o = o.filter(F.col("o_orderdate").isNotNull())
    c = customers.select("c_custkey", "c_nationkey").filter(F.col("c_nationkey").isNotNull())
    return o.join(c, o["o_custkey"] == c["c_custkey"], "inner")


def supplier_side(suppliers: DataFrame) -> DataFrame:
    """Suppliers with a known nation."""
    return suppliers.select("s_suppkey", "s_nationkey").filter(F.col("s_nationkey").isNotNull())


def lines_with_sides(lines: DataFrame, supplier_rows: DataFrame, order_rows: DataFrame,
                     carry: Sequence[str] = (), order_carry: Sequence[str] = ()) -> DataFrame:
    """Usable lines joined to prepared supplier and order sides, with the line features."""
    l = _dated_lines(lines, carry).filter(
        F.col("l_quantity").isNotNull()
        & F.col("l_commitdate").isNotNull()
        & F.col("l_receiptdate").isNotNull()
    )
    with_supplier = l.join(supplier_rows, l["l_suppkey"] == supplier_rows["s_suppkey"], "inner")
    joined = with_supplier.join(
        order_rows, with_supplier["l_orderkey"] == order_rows["o_orderkey"], "inner")
    derived = joined.withColumns(_line_derivations())
    return derived.select(
        *LINE_FEATURE_COLUMNS, *carry, *order_carry, "s_nationkey", "c_nationkey", "o_orderdate"
    )


def line_features(lines: DataFrame, orders: DataFrame, suppliers: DataFrame,
                  customers: DataFrame, carry: Sequence[str] = (),
                  order_carry: Sequence[str] = ()) -> DataFrame:
    """One row per usable joined line: lateness, cross-border flag and promised lead time.

    A line is usable when its order date, commit and receipt dates, quantity,
    and both nation keys are present (the lead time is then present too).
    ``carry`` names extra line columns to keep (for example ``l_shipmode``),
    ``order_carry`` extra order columns (for example ``o_orderpriority``);
    ``s_nationkey``, ``c_nationkey`` and ``o_orderdate`` are kept as well.
    """
    return lines_with_sides(lines, supplier_side(suppliers),
                            order_side(orders, customers, order_carry), carry, order_carry)


def order_rollup(line_rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per order with at least one usable line.

    ``total_volume`` sums the quantities; the three means are unweighted over
    the order's lines (a repeated line counts each time); ``is_late`` is 1
    when more than half of the lines are late. ``carry`` names per-order
    columns (constant within an order, such as ``o_custkey``) to keep.
    """
    aggs = [
        F.sum("l_quantity").alias("total_volume"),
        F.avg("expected_lead_time").alias("avg_expected_lead_time"),
        F.avg("logistic_distance").alias("avg_logistic_distance"),
        F.avg("is_late").alias("late_ratio"),
    ]
    aggs += [F.max(c).alias(c) for c in carry]
    per_order = line_rows.groupBy("o_orderkey").agg(*aggs)
    labelled = per_order.withColumn("is_late", threshold_label("late_ratio", 0.5))
    return labelled.select("o_orderkey", *ORDER_FEATURES, "late_ratio", "is_late", *carry)


def _combined_orders(lines: DataFrame, orders: DataFrame, suppliers: DataFrame, customers: DataFrame,
                     carry: Sequence[str]) -> DataFrame:
    """Per order, its model features and the counts ``_lines``, ``_late`` and ``_received`` of ``lines``.

    ``lines`` have their dates read and their gaps filtered out. They are combined per order and supplier
    nation before they meet the orders (see ``order_features``).
    """
    s = supplier_side(suppliers)
    with_supplier = lines.join(s, lines["l_suppkey"] == s["s_suppkey"], "inner")
    per_nation = with_supplier.groupBy("l_orderkey", "s_nationkey").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("l_quantity").alias("_volume"),
        F.sum(F.unix_date("l_commitdate").cast("long")).alias("_commit_days"),
        F.sum(after_flag("l_receiptdate", "l_commitdate").cast("long")).alias("_n_late"),
        F.count("l_receiptdate").alias("_n_received"),
    )
    oc = order_side(orders, customers, [c for c in carry if c not in ("o_custkey", "o_orderdate")])
    joined = per_nation.join(oc, per_nation["l_orderkey"] == oc["o_orderkey"], "inner")
    foreign = F.when(F.col("s_nationkey") != F.col("c_nationkey"), F.col("_n")).otherwise(F.lit(0).cast("long"))
    lead_days = F.col("_commit_days") - F.col("_n") * F.unix_date("o_orderdate").cast("long")
    return joined.groupBy("o_orderkey").agg(
        F.sum("_n").alias("_lines"),
        F.sum("_volume").alias("total_volume"),
        (F.sum(lead_days) / F.sum("_n")).alias("avg_expected_lead_time"),
        (F.sum(foreign) / F.sum("_n")).alias("avg_logistic_distance"),
        F.sum("_n_late").alias("_late"),
        F.sum("_n_received").alias("_received"),
        *(F.max(c).alias(c) for c in carry),
    )


def order_features(lines: DataFrame, orders: DataFrame, suppliers: DataFrame,
                   customers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The labelled per-order table, with the lines aggregated before the order join.

    Same rows and values as ``order_rollup(line_features(...))``, with a
    cheaper plan for large inputs. Every per-order measure but one needs only
    line columns: quantity, lateness, and the commit date, since the mean lead
    time is ``(sum of commit days - n * order day) / n``. The cross-border share
    needs the customer's nation, so lines are counted per order and supplier
    nation. That happens map-side, where the lines of an order sit together in the
    input, and an order of any size leaves at most one row per nation. Only these rows
    are shuffled and joined to orders and customers. The join and the final step stay
    on the order key. All sums are of integers, so the results are exact.
    ``carry`` names order columns to keep (such as ``o_custkey`` or ``o_orderdate``).
    """
    usable = _dated_lines(lines, ()).filter(
        F.col("l_quantity").isNotNull()
        & F.col("l_commitdate").isNotNull()
        & F.col("l_receiptdate").isNotNull()
    )
    combined = _combined_orders(usable, orders, suppliers, customers, carry)
    labelled = combined.withColumn("late_ratio", F.col("_late") / F.col("_lines")).withColumn(
        "is_late", threshold_label("late_ratio", 0.5))
    return labelled.select("o_orderkey", *ORDER_FEATURES, "late_ratio", "is_late", *carry)


def open_orders(lines: DataFrame, orders: DataFrame, suppliers: DataFrame, customers: DataFrame) -> DataFrame:
    """The model features of orders of which nothing has been received yet.

    Their lines are usable but for the receipt date, and no line has a readable one. So no order is both
    here and in ``order_features``.
    """
    promised = _dated_lines(lines, ()).filter(F.col("l_quantity").isNotNull() & F.col("l_commitdate").isNotNull())
    combined = _combined_orders(promised, orders, suppliers, customers, ())
    return combined.filter(F.col("_received") == 0).select("o_orderkey", *ORDER_FEATURES)


def line_fates(lines: DataFrame, orders: DataFrame, suppliers: DataFrame,
               customers: DataFrame) -> DataFrame:
    """Every line with the first reason it is lost, or ``kept``.

    Reasons in order: ``no_order``, ``no_supplier``, ``no_customer`` (null or
    unknown customer key), ``incomplete`` (a needed value is null or
    unreadable). Outer joins keep every line; keys of the three right-hand
    tables are never null, so a null key means no match.
    """
    s = suppliers.select("s_suppkey", "s_nationkey")
    l = _dated_lines(lines, ())
    oc = _orders_with_customers(orders, customers, "left")
    with_order = l.join(oc, l["l_orderkey"] == oc["o_orderkey"], "left")
    x = with_order.join(s, with_order["l_suppkey"] == s["s_suppkey"], "left")
    incomplete = (
        F.col("o_orderdate").isNull()
        | F.col("l_commitdate").isNull()
        | F.col("l_receiptdate").isNull()
        | F.col("l_quantity").isNull()
        | F.col("s_nationkey").isNull()
        | F.col("c_nationkey").isNull()
    )
    reason = (
        F.when(F.col("o_orderkey").isNull(), "no_order")
        .when(F.col("s_suppkey").isNull(), "no_supplier")
        .when(F.col("c_custkey").isNull(), "no_customer")
        .when(incomplete, "incomplete")
        .otherwise("kept")
    )
    return x.select(reason.alias("reason"))


FATES = ("no_order", "no_supplier", "no_customer", "incomplete", "kept")


def fate_counts(lines: DataFrame, orders: DataFrame, suppliers: DataFrame,
                customers: DataFrame) -> DataFrame:
    """Lines per reason they are lost (as in ``line_fates``), without a shuffle per line.

    Lines are joined to suppliers and counted per order map-side: without a
    supplier, with a missing line value, or complete. One row per order then
    meets its order and customer, and the order-level checks decide which
    reason each of those counts belongs to. One row per reason that occurs
    (``reason``, ``lines``).
    """
    l = _dated_lines(lines, ())
    s = suppliers.select("s_suppkey", "s_nationkey")
    ls = l.join(s, l["l_suppkey"] == s["s_suppkey"], "left")
    found = F.col("s_suppkey").isNotNull()
    line_gap = (F.col("l_quantity").isNull() | F.col("l_commitdate").isNull()
                | F.col("l_receiptdate").isNull() | F.col("s_nationkey").isNull())
    per_order = ls.groupBy("l_orderkey").agg(
        F.count_if(~found).alias("_no_supplier"),
        F.count_if(found & line_gap).alias("_gap"),
        F.count_if(found & ~line_gap).alias("_whole"),
    )
    oc = _orders_with_customers(orders, customers, "left")
    x = per_order.join(oc, per_order["l_orderkey"] == oc["o_orderkey"], "left")
    no_order = F.col("o_orderkey").isNull()
    no_customer = ~no_order & F.col("c_custkey").isNull()
    order_gap = F.col("o_orderdate").isNull() | F.col("c_nationkey").isNull()
    usable_order = ~no_order & ~no_customer
    found_lines = F.col("_gap") + F.col("_whole")
    zero = F.lit(0).cast("long")
    counts = x.agg(
        F.sum(F.when(no_order, F.col("_no_supplier") + found_lines).otherwise(zero)).alias("no_order"),
        F.sum(F.when(~no_order, F.col("_no_supplier")).otherwise(zero)).alias("no_supplier"),
        F.sum(F.when(no_customer, found_lines).otherwise(zero)).alias("no_customer"),
        F.sum(F.when(usable_order & order_gap, found_lines)
              .when(usable_order, F.col("_gap")).otherwise(zero)).alias("incomplete"),
        F.sum(F.when(usable_order & ~order_gap, F.col("_whole")).otherwise(zero)).alias("kept"),
    )
    pairs = ", ".join(f"'{r}', coalesce(`{r}`, 0L)" for r in FATES)
    stacked = counts.selectExpr(f"stack({len(FATES)}, {pairs}) AS (reason, lines)")
    return stacked.filter(F.col("lines") > 0)
