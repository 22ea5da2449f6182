"""Size checks that guard every broadcast and collect."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, DataType, StringType

MODEL_BUDGET_KEY = "spark.reviewloom.maxBroadcastModelBytes"
DEFAULT_MODEL_BUDGET = 128 * 2**20
SOLVER_BUDGET_KEY = "spark.reviewloom.maxSolverBytes"
DEFAULT_SOLVER_BUDGET = 512 * 2**20
VALUE_BYTES = 8


def get_model_budget(spark: SparkSession) -> int:
    """Return the maximum bytes of model state per process. Larger models stay in distributed tables."""
    return int(spark.conf.get(MODEL_BUDGET_KEY, str(DEFAULT_MODEL_BUDGET)))


def fits_solver_budget(
    spark: SparkSession, n_bytes: int, n_copies: int, id_bytes: int = 0
) -> bool:
    """Return whether a solver can broadcast an ``n_bytes`` array and its IDs, and hold ``n_copies`` plus the IDs."""
    solver_budget = int(spark.conf.get(SOLVER_BUDGET_KEY, str(DEFAULT_SOLVER_BUDGET)))
    return (
        n_bytes + id_bytes <= get_model_budget(spark)
        and n_copies * n_bytes + id_bytes <= solver_budget
    )


def fits_model_budget(df: DataFrame) -> bool:
    return measure_table_bytes(df) <= get_model_budget(df.sparkSession)


def measure_table_bytes(df: DataFrame, extra_values_per_row: int = 0) -> int:
    """Compute the size in bytes of a DataFrame of strings, numbers and numeric arrays."""
    sizes = (_value_bytes(col(field.name), field.dataType) for field in df.schema)
    return (
        df.agg(F.sum(sum(sizes, lit(extra_values_per_row * VALUE_BYTES)))).first()[0]
        or 0
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return zeroifnull(octet_length(value)) + VALUE_BYTES
    if isinstance(data_type, ArrayType):
        return zeroifnull(array_size(value)) * VALUE_BYTES
    return lit(VALUE_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the statistics of ``df`` are within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    return _estimate_plan_bytes(_get_optimized_plan(df)) <= _get_broadcast_threshold(
        df.sparkSession
    )


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the combined size of the inputs of ``df`` is within the broadcast threshold. Runs no job."""
    inputs = _get_optimized_plan(df).collectLeaves()
    total_bytes = sum(
        _estimate_plan_bytes(inputs.apply(i)) for i in range(inputs.size())
    )
    return total_bytes <= _get_broadcast_threshold(df.sparkSession)


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _estimate_plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def compute_split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Compute the input split size per task, using the same settings as Spark's built-in file sources."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism + 1
    return min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame expected to be small, such as a list of labels; raise if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows:,} {description}")
    return rows


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to one partition per core, only if ``df`` has at most half that many partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if 2 * df.rdd.getNumPartitions() <= n_cores else df
    )
