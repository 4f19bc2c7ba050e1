"""Deterministic synthetic employee records for populating and load-testing a message log."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import literal

# The default record count and seed, and the values that fields are sampled from.
DEFAULT_COUNT = 10_000
DEFAULT_SEED = 300
AGES = range(20, 60)
SALARIES = range(100, 30_001, 100)
DEPARTMENTS = ("行政部", "账务部", "市场部", "技术部", "销售部")


def generate_employees(
    spark: SparkSession, count: int = DEFAULT_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate employee records with IDs 1 to `count`.

    Values are sampled by hashing the seed, field name and ID, so an ID produces the same record regardless of the
    count or partitioning.
    """

    def build_index_expr(field: str, num_choices: int) -> str:
        return f"CAST(pmod(xxhash64({seed}L, '{field}', id), {num_choices}) AS INT)"

    def build_numeric_expr(field: str, value_range: range) -> str:
        return f"{value_range.start} + {value_range.step} * {build_index_expr(field, len(value_range))} AS {field}"

    return spark.range(1, count + 1).selectExpr(
        "id",
        "concat('user', id) AS name",
        "concat('password', id) AS password",
        build_numeric_expr("age", AGES),
        build_numeric_expr("salary", SALARIES),
        f"array({', '.join(map(literal, DEPARTMENTS))})[{build_index_expr('department', len(DEPARTMENTS))}] AS department",
    )
