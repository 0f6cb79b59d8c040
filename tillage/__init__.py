"""tillage: DataFrame operators and batch/stream jobs for cleaning, feature
engineering, classification and evaluation on Spark.

Three jobs are built from the operators:

* ``plans.catalogue`` cleans and summarises a product catalogue;
* ``plans.deliveries`` turns an order book into per-order delivery features
  and late-order models;
* ``plans.housing`` turns census block groups into value-band features and
  models.

Every operator takes and returns DataFrames (or Columns); nothing is
collected to the driver beyond a fitted model or a handful of metrics.
"""

__version__ = "0.1.0"
