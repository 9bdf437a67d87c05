"""Where data comes from and goes to: broker topics, stage folders, core tables."""

from eventmart.sources.broker import kafka_options, read_kafka_stream, read_landing_stream
from eventmart.sources.stage import read_stage, write_stage
from eventmart.sources.tables import read_table, read_wire, workspace

__all__ = [
    "kafka_options",
    "read_kafka_stream",
    "read_landing_stream",
    "read_stage",
    "read_table",
    "read_wire",
    "workspace",
    "write_stage",
]
