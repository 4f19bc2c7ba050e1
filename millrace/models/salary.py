"""Predict salary from department and age.

Each department has its own regression line through its mean age and mean salary. Slopes of small departments shrink
towards the yearly raise pooled across departments, and unseen departments fall back to a global fit. The model is a
table with one row per department, so it scales to any number of departments.
"""

from pyspark.sql import DataFrame

from millrace.operators.grouping import summarize
from millrace.operators.joins import salted_lookup_join
from millrace.runtime import materialize
from millrace.sinks.store import WriteMode, Table
from millrace.sources.generator import SALARIES

MODEL = Table(
    "salary_model",
    "department STRING, is_default BOOLEAN, intercept DOUBLE, slope DOUBLE",
    WriteMode.REPLACE,
)

_CLAMPED_AGE = "least(greatest(CAST(age AS BIGINT), 16), 70)"
# The pooled slope carries the weight of about two rows with typical age variance.
_SHARED_SLOPE_WEIGHT = 250


def split(df: DataFrame) -> DataFrame:
    """Add data_split. Rows with an in-range salary are train or, for every fifth id, test; the rest are unlabelled."""
    is_labelled = f"salary BETWEEN {SALARIES[0]} AND {SALARIES[-1]}"
    return df.selectExpr(
        "*",
        f"IF({is_labelled}, IF(id % 5 = 0, 'test', 'train'), 'unlabelled') AS data_split",
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Fit an intercept and slope per department, plus a fallback row marked is_default for unseen departments."""
    # Integer sums are order-independent, which makes the model reproducible.
    sum_exprs = {
        "n": "count(*)",
        "x": "sum(x)",
        "y": "sum(y)",
        "xx": "sum(x * x)",
        "xy": "sum(x * y)",
    }
    points = train_df.selectExpr("department", f"{_CLAMPED_AGE} AS x", "salary AS y")
    department_sums = materialize(summarize(points, ["department"], **sum_exprs))
    global_sums = summarize(
        department_sums, [], **{name: f"sum({name})" for name in sum_exprs}
    ).filter("n > 0")
    moments = (
        department_sums.selectExpr("*", "false AS is_default")
        .unionByName(
            global_sums.selectExpr("*", "true AS is_default"), allowMissingColumns=True
        )
        .selectExpr("*", "x / n AS mean_x", "y / n AS mean_y")
        .selectExpr("*", "xx - mean_x * x AS spread", "xy - mean_x * y AS co_spread")
    )
    (relative_slope,) = (
        moments.filter("NOT is_default")
        .selectExpr(
            "coalesce(round(try_divide(sum(co_spread), sum(spread * mean_y)), 6), 0)"
        )
        .first()
    )
    slope = f"(co_spread + {_SHARED_SLOPE_WEIGHT} * {relative_slope}D * mean_y) / (spread + {_SHARED_SLOPE_WEIGHT})"
    coefficients = [f"mean_y - {slope} * mean_x AS intercept", f"{slope} AS slope"]
    return moments.selectExpr("department", "is_default", *coefficients)


def impute(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add predicted_salary and filled_salary, which fills null salaries with the prediction rounded to the nearest step."""
    low = SALARIES[0]
    high = SALARIES[-1]
    step = SALARIES.step
    intercept, slope = model.filter("is_default").select(
        "intercept", "slope"
    ).first() or ((low + high) / 2, 0.0)
    prediction = f"coalesce(intercept + slope * {_CLAMPED_AGE}, {intercept}D + {slope}D * {_CLAMPED_AGE})"
    imputed = f"coalesce(salary, CAST(floor(predicted_salary / {step} + 0.5D) * {step} AS INT))"
    return (
        salted_lookup_join(df, model.filter("NOT is_default"), ["department"])
        .selectExpr(
            *df.columns,
            f"round(least(greatest({prediction}, {low}), {high}), 2) AS predicted_salary",
        )
        .selectExpr("*", f"{imputed} AS filled_salary")
    )
