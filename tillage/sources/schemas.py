"""Declared schemas of the input tables.

Readers never infer types: a schema pass scans every byte of a delimited
file and can guess differently from one batch of files to the next.
"""

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """Nullable columns from ``"name TYPE, name TYPE, ..."`` (types as in ``_TYPES``)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


ORDER_LINES = _schema(
    "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
    "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
    "l_returnflag STRING, l_linestatus STRING, l_shipdate STRING, l_commitdate STRING, "
    "l_receiptdate STRING, l_shipinstruct STRING, l_shipmode STRING, l_comment STRING"
)

PURCHASE_ORDERS = _schema(
    "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
    "o_orderdate STRING, o_orderpriority STRING, o_clerk STRING, o_shippriority INT, "
    "o_comment STRING"
)

CUSTOMER_ACCOUNTS = _schema(
    "c_custkey BIGINT, c_name STRING, c_address STRING, c_nationkey INT, c_phone STRING, "
    "c_acctbal DOUBLE, c_mktsegment STRING, c_comment STRING"
)

SUPPLIER_ACCOUNTS = _schema(
    "s_suppkey BIGINT, s_name STRING, s_address STRING, s_nationkey INT, s_phone STRING, "
    "s_acctbal DOUBLE, s_comment STRING"
)

NATION_CODES = _schema("n_nationkey INT, n_name STRING, n_regionkey INT, n_comment STRING")

PRODUCTS = _schema(
    "ProductId BIGINT, Name STRING, Brand STRING, Category STRING, Price STRING, "
    "Stock STRING, Availability STRING"
)

BLOCK_GROUPS = _schema(
    "block_id BIGINT, longitude DOUBLE, latitude DOUBLE, housing_median_age DOUBLE, "
    "total_rooms DOUBLE, total_bedrooms DOUBLE, population DOUBLE, households DOUBLE, "
    "median_income DOUBLE, median_house_value DOUBLE, ocean_proximity STRING"
)

# Output of the catalogue cleaning, also the schema its CSV export is read back with.
CLEAN_PRODUCTS = _schema(
    "ProductId BIGINT, Name STRING, Brand STRING, Category STRING, Price DOUBLE, "
    "Stock INT, Availability STRING, InventoryValue DOUBLE, IsAvailable BOOLEAN"
)

# Output of the housing feature build, also the schema of its CSV export.
HOUSING_FEATURES = _schema(
    "block_id BIGINT, housing_median_age DOUBLE, total_rooms DOUBLE, "
    "total_bedrooms DOUBLE, population DOUBLE, households DOUBLE, median_income DOUBLE, "
    "quartos_por_household DOUBLE, bedrooms_por_household DOUBLE, "
    "pessoas_por_household DOUBLE, ratio_bedrooms_rooms DOUBLE, distancia_LA DOUBLE, "
    "densidade_populacional DOUBLE, tamanho_medio_household DOUBLE, "
    "categoria_desenvolvimento STRING, categoria_renda STRING, ocean_proximity STRING, "
    "faixa_valor STRING, median_house_value DOUBLE"
)

# Exported predictions of a late-order model.
LATE_PREDICTIONS = _schema(
    "o_orderkey BIGINT, is_late INT, prediction DOUBLE, probability_0 DOUBLE, probability_1 DOUBLE"
)

TABLES = {
    "order_lines": ORDER_LINES,
    "purchase_orders": PURCHASE_ORDERS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "supplier_accounts": SUPPLIER_ACCOUNTS,
    "nation_codes": NATION_CODES,
    "products": PRODUCTS,
    "block_groups": BLOCK_GROUPS,
}
