"""Plans that build sketches and models of the log, loaders and records."""

from pyspark.sql import DataFrame, SparkSession

from millrace.models import anomalies, forecast, id_filter, salary, sketches
from millrace.models.commit_time import fit_commit_times
from millrace.operators.messages import deduplicate_messages, decode_valid_records
from millrace.plans.wiring import TOPIC, message_log, write_and_read_back
from millrace.runtime import materialize, make_unique_path
from millrace.schemas import EMPLOYEE_SCHEMA
from millrace.sources.tables import read_table


def approx_distinct_employees(spark: SparkSession, data: str) -> DataFrame:
    """Store per-minute id sketches and use them to estimate distinct employees per minute, hour and day."""
    records = deduplicate_messages(
        decode_valid_records(message_log(spark, data).read(TOPIC), EMPLOYEE_SCHEMA)
    )
    return sketches.distinct_ids(
        write_and_read_back(sketches.ID_SKETCHES, sketches.sketch_ids(records))
    )


def approx_message_sizes(spark: SparkSession, data: str) -> DataFrame:
    """Estimate message size percentiles per topic, for tuning fetch sizes and statement limits."""
    return sketches.approx_size_percentiles(message_log(spark, data).read())


def approx_hot_keys(spark: SparkSession, data: str) -> DataFrame:
    """Find each topic's hot keys, using memory that does not grow with key cardinality."""
    return sketches.find_frequent_keys(message_log(spark, data).read())


def approx_loaded_filter(spark: SparkSession, data: str) -> DataFrame:
    """Store a Bloom filter of the target's ids and probe it with the feed's ids."""
    path = make_unique_path(spark, "id-filter")
    id_filter.save_bloom_filter(read_table(spark, data, "employee_target"), path)
    return id_filter.probe_bloom_filter(read_table(spark, data, "employee_feed"), path)


def commit_time_model(spark: SparkSession, data: str) -> DataFrame:
    """Fit each loader's transaction duration against row count, to size batches for the commit interval."""
    return fit_commit_times(read_table(spark, data, "txn_events"))


def volume_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Train on earlier windows to forecast next-window volume, so loaders can be scaled in advance."""
    examples = forecast.build_examples(message_log(spark, data).read(TOPIC))
    path = make_unique_path(spark, "volume-model")
    forecast.save(spark, forecast.fit(examples.filter("NOT is_test")), path)
    return forecast.predict(examples, forecast.load(spark, path)).drop("topic")


def salary_imputation(spark: SparkSession, data: str) -> DataFrame:
    """Fit a salary model on department and age, and impute the feed's missing salaries."""
    dataset = salary.split(
        read_table(spark, data, "employee_feed").select(
            "id", "age", "department", "salary"
        )
    )
    return salary.impute(
        dataset,
        write_and_read_back(
            salary.MODEL, salary.fit(dataset.filter("data_split = 'train'"))
        ),
    )


def payload_anomaly_scores(spark: SparkSession, data: str) -> DataFrame:
    """Fit a per-topic anomaly model and score every message to detect faulty producers."""
    features = materialize(anomalies.extract_features(message_log(spark, data).read()))
    return anomalies.score(
        features, write_and_read_back(anomalies.MODEL, anomalies.fit(features))
    )
