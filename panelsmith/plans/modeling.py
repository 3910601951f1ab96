"""Jobs that discover hierarchies in the data and build star schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from panelsmith.functions.dates import calendar_levels
from panelsmith.operators import dependencies
from panelsmith.operators.dimensions import (
    LOAD_STAMP,
    Calendar,
    build_dimension,
    stamped,
)
from panelsmith.operators.facts import star_from_flat
from panelsmith.operators.joins import lookup_join
from panelsmith.operators.rollups import flatten
from panelsmith.operators.star import Dimension, Measure, Star
from panelsmith.plans.inputs import (
    read_national_panel,
    resolve_output_folder,
    read_tables,
    staged,
)
from panelsmith.presets.columns import (
    ATTRIBUTES,
    DAY,
    EPIDEMIC,
    KEY,
    LOCATIONS,
    PLACE_COLUMNS,
    PLACE_LEVELS,
    ROW_ID,
    TIME_LEVELS,
)
from panelsmith.presets.star import TIME_DIMENSION, PLACE_DIMENSION
from panelsmith.sources.tables import TableFolder
from panelsmith.storage import materialize

HIERARCHIES = {"place": PLACE_LEVELS, "time": TIME_LEVELS}
LEVELS = (*PLACE_LEVELS, *TIME_LEVELS)

ORDERS_STAR = Star(
    fact="Fact_Orders",
    surrogate_key="fact_sk",
    dimensions=(
        Dimension("Dim_Customer", "customer_sk", ("o_custkey", "n_name", "r_name")),
        Dimension(
            "Dim_Order_Date", "date_sk", ("order_date", "month", "quarter", "year")
        ),
    ),
    measures=(Measure("o_totalprice"),),
)


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover functional dependencies in the national rows, as the basis for dimension hierarchies."""
    return dependencies.find_dependencies(
        _read_hierarchy_columns(spark, data_dir), LEVELS, (*LEVELS, *ATTRIBUTES)
    )


def validate_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each location and time hierarchy level functionally determines the next in the national rows."""
    return dependencies.check_hierarchies(
        _read_hierarchy_columns(spark, data_dir), HIERARCHIES
    )


def attribute_tree_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a star schema's attribute tree from functional dependencies, rooted at location code and date."""
    return dependencies.derive_attribute_tree(
        _read_hierarchy_columns(spark, data_dir), KEY, LEVELS, (*LEVELS, *ATTRIBUTES)
    )


def build_dim_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the time dimension, with one row per day from the first to the last staged report."""
    calendar = Calendar.spanning(staged(spark, data_dir, EPIDEMIC)[EPIDEMIC], DAY)
    return _write_dimension(
        calendar.table(spark, TIME_DIMENSION), TIME_DIMENSION, output_dir
    )


def build_dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the location dimension from the staged locations, with typed attributes and consecutive surrogate keys."""
    locations_df = build_dimension(
        staged(spark, data_dir, LOCATIONS)[LOCATIONS], PLACE_DIMENSION, ROW_ID
    )
    return _write_dimension(locations_df, PLACE_DIMENSION, output_dir)


def star_from_spec_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    star: Star = ORDERS_STAR,
) -> DataFrame:
    """Build and write an example star schema from denormalized orders, and return the facts joined to their dimensions.

    ``star`` defines the attribute tree, with one branch per dimension, and the measures.
    """
    tables = star_from_flat(_denormalize_orders(spark, data_dir), star, "o_orderkey")
    target = TableFolder(spark, resolve_output_folder(spark, output_dir, "orders_star"))
    target.write_all(tables)
    written_tables = {
        name: target.read(name, table.schema) for name, table in tables.items()
    }
    levels = [level for dimension in star.dimensions for level in dimension.levels]
    return flatten(written_tables, star).select(
        star.surrogate_key, *star.foreign_keys, *levels, *star.measure_names()
    )


def _denormalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customer, nation, region = read_tables(
        spark, data_dir, ["orders", "customer", "nation", "region"]
    )
    nations = lookup_join(
        nation, region.withColumnRenamed("r_regionkey", "n_regionkey"), ["n_regionkey"]
    )
    customers = customer.selectExpr(
        "c_custkey AS o_custkey", "c_nationkey AS n_nationkey"
    )
    customer_locations = materialize(
        lookup_join(customers, nations, ["n_nationkey"]).select(
            "o_custkey", "n_name", "r_name"
        )
    )
    orders_with_dates = orders.withColumn(
        "order_date", to_date("o_orderdate")
    ).withColumns(calendar_levels("order_date"))
    return lookup_join(orders_with_dates, customer_locations, ["o_custkey"])


def _read_hierarchy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_national_panel(spark, data_dir, PLACE_COLUMNS).withColumns(
        calendar_levels(DAY)
    )


def _write_dimension(
    table: DataFrame, dimension: Dimension, output_dir: str | None
) -> DataFrame:
    spark = table.sparkSession
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, dimension.name)
    )
    return target.store(dimension.name, stamped(table)).drop(LOAD_STAMP)
