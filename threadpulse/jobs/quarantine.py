"""Route messages to accepted and quarantined outputs so that none is silently dropped."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.messages import FIELDS, decode
from threadpulse.sources.files import write_table


class RoutedMessages(NamedTuple):
    """The two outputs of :func:`route_messages`, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def route_messages(messages: DataFrame, output: str) -> RoutedMessages:
    """Write each message to ``output/verdict=accepted`` or ``output/verdict=quarantined``.

    Accepted messages are stored decoded; quarantined ones keep their raw payload and the rejection
    reason. Both partitions are written in one pass and one commit, so each message lands in exactly
    one of them.
    """
    is_accepted = F.col("reason").isNull()
    routed_df = decode(messages).select(
        "msg_offset",
        "msg_time",
        *[F.when(is_accepted, F.col(name)).alias(name) for name in FIELDS],
        F.when(~is_accepted, F.col("payload")).alias("payload"),
        "reason",
        F.when(is_accepted, "accepted").otherwise("quarantined").alias("verdict"),
    )
    written_df = write_table(routed_df, output, "verdict")

    def read_partition(verdict: str, *columns: str) -> DataFrame:
        return written_df.filter(F.col("verdict") == verdict).select(
            "msg_offset", "msg_time", *columns
        )

    return RoutedMessages(
        read_partition("accepted", *FIELDS),
        read_partition("quarantined", "payload", "reason"),
    )
