"""Physical plan inspection helpers and Spark configs that force large-table plans on small data."""

from pyspark.sql import DataFrame

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan."""
    df._jdf.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]
