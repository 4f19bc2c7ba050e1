"""Streaming jobs that sessionize messages.

Each batch writes the sessions of its own messages, and the store merges those within the session gap. Unlike
`session_window`, this needs no watermark: an arbitrarily late message can still merge two sessions into one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.functions.time import COMMIT_SECONDS
from millrace.operators.sessions import merge_sessions
from millrace.schemas import POSITION_KEYS, POSITION_SCHEMA
from millrace.sinks.store import Store, Table, Writes
from millrace.streaming.job import MicroBatch, StreamJob
from millrace.streaming.monitors import VALUE_BYTES_EXPR

_SESSION_SCHEMA = "session_start TIMESTAMP, session_end TIMESTAMP, message_count BIGINT"
_SINGLE_MESSAGE_SESSION_EXPRS = (
    "* EXCEPT (log_time)",
    "log_time AS session_start",
    "log_time AS session_end",
    "1L AS message_count",
)


@dataclass(frozen=True)
class KeySessions(StreamJob):
    """Sessionize messages by topic and key to detect clients stuck in a retry loop."""

    gap_seconds: float = 30

    @property
    def sessions(self) -> Table:
        return Table(
            "key_sessions",
            f"topic STRING, msg_key BINARY, {_SESSION_SCHEMA}, value_bytes BIGINT",
            merge=self._merge,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.filter("msg_key IS NOT NULL").selectExpr(
            *POSITION_KEYS, "msg_key", "log_time", VALUE_BYTES_EXPR
        )

    def writes(self, batch: MicroBatch) -> Writes:
        return {
            self.sessions: self._merge(
                batch.rows.selectExpr(*_SINGLE_MESSAGE_SESSION_EXPRS)
            )
        }

    def _merge(self, sessions: DataFrame) -> DataFrame:
        aggregates = {
            "message_count": "sum(message_count)",
            "value_bytes": "sum(value_bytes)",
        }
        return merge_sessions(
            sessions, ["msg_key", "topic"], self.gap_seconds, **aggregates
        )


@dataclass(frozen=True)
class DropRetries(StreamJob):
    """Deduplicate producer retries (the same value at a new offset), keeping the earliest message.

    Values are compared by SHA-256, so no payload is shuffled or stored.
    """

    gap_seconds: float = COMMIT_SECONDS

    @property
    def series(self) -> Table:
        return Table(
            "retry_series",
            f"{POSITION_SCHEMA}, fingerprint BINARY, {_SESSION_SCHEMA}",
            merge=self._merge,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        # A null value is never a retry, so use its position as the fingerprint to give it a session of its own.
        fingerprint_expr = "coalesce(unhex(sha2(msg_value, 256)), CAST(concat(log_partition, ':', log_offset) AS BINARY))"
        return messages.selectExpr(
            *POSITION_KEYS, "log_time", f"{fingerprint_expr} AS fingerprint"
        )

    def writes(self, batch: MicroBatch) -> Writes:
        return {
            self.series: self._merge(
                batch.rows.selectExpr(*_SINGLE_MESSAGE_SESSION_EXPRS)
            )
        }

    def originals(self, store: Store) -> DataFrame:
        """Return each original message with the number of retries in its session."""
        return store.read(self.series).selectExpr(
            *POSITION_KEYS,
            "session_start AS log_time",
            "message_count - 1 AS retry_count",
        )

    def _merge(self, sessions: DataFrame) -> DataFrame:
        with_original = sessions.selectExpr(
            "*", "struct(session_start, log_partition, log_offset) AS original"
        )
        aggregates = {
            "message_count": "sum(message_count)",
            "original": "min(original)",
        }
        return merge_sessions(
            with_original, ["fingerprint", "topic"], self.gap_seconds, **aggregates
        ).selectExpr(
            "* EXCEPT (original)", "original.log_partition", "original.log_offset"
        )
