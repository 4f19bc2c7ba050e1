"""Record and message schemas shared across jobs."""

from pyspark.sql.types import StructType

Schema = str | StructType

MESSAGE_SCHEMA = (
    "msg_key BINARY, msg_value BINARY, topic STRING, log_partition INT, log_offset BIGINT, "
    "log_time TIMESTAMP, time_type INT"
)
EMPLOYEE_SCHEMA = (
    "id BIGINT, name STRING, password STRING, age INT, salary INT, department STRING"
)
EMPLOYEE_FIELDS = ("id", "name", "password", "age", "salary", "department")
GROUP_OFFSET_SCHEMA = "group_id STRING, topic STRING, log_partition INT, next_offset BIGINT, committed_at TIMESTAMP"
LEDGER_ENTRY_SCHEMA = (
    "query_id STRING, batch_id BIGINT, row_count BIGINT, committed_at TIMESTAMP"
)

PARTITION_KEYS = ("topic", "log_partition")
POSITION_KEYS = (*PARTITION_KEYS, "log_offset")
POSITION_SCHEMA = "topic STRING, log_partition INT, log_offset BIGINT"
LOG_ORDER = ("log_time", "log_partition", "log_offset")
BATCH_KEYS = ("query_id", "batch_id")
ATTEMPT_KEYS = (*BATCH_KEYS, "attempt")


def as_struct(*schemas: Schema) -> StructType:
    """Concatenate schemas, given as DDL strings or StructTypes, into a single StructType."""
    structs = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
        for schema in schemas
    )
    return StructType([field for struct in structs for field in struct])
