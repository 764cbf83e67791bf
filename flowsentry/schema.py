"""Flow table schema and validation of required columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

LABEL = "label"
NORMAL, ATTACK = 0, 1
SPLITS = ("train", "val", "test")

# NetFlow fields used as features, in model input order, with their raw table types.
FEATURE_TYPES = {
    "protocol": "bigint",
    "l7_proto": "string",
    "in_bytes": "bigint",
    "out_bytes": "bigint",
    "in_pkts": "bigint",
    "out_pkts": "bigint",
    "flow_duration_milliseconds": "bigint",
    "duration_in": "bigint",
    "duration_out": "bigint",
    "tcp_flags": "bigint",
    "client_tcp_flags": "bigint",
    "server_tcp_flags": "bigint",
    "min_ttl": "bigint",
    "max_ttl": "bigint",
    "longest_flow_pkt": "bigint",
    "shortest_flow_pkt": "bigint",
    "min_ip_pkt_len": "bigint",
    "max_ip_pkt_len": "bigint",
    "src_to_dst_second_bytes": "double",
    "dst_to_src_second_bytes": "double",
    "src_to_dst_avg_throughput": "double",
    "dst_to_src_avg_throughput": "double",
    "retransmitted_in_bytes": "bigint",
    "retransmitted_in_pkts": "bigint",
    "retransmitted_out_bytes": "bigint",
    "retransmitted_out_pkts": "bigint",
    "num_pkts_up_to_128_bytes": "bigint",
    "num_pkts_128_to_256_bytes": "bigint",
    "num_pkts_256_to_512_bytes": "bigint",
    "num_pkts_512_to_1024_bytes": "bigint",
    "num_pkts_1024_to_1514_bytes": "bigint",
    "src_to_dst_iat_min": "double",
    "src_to_dst_iat_max": "double",
    "src_to_dst_iat_avg": "double",
    "src_to_dst_iat_stddev": "double",
    "dst_to_src_iat_min": "double",
    "dst_to_src_iat_max": "double",
    "dst_to_src_iat_avg": "double",
    "dst_to_src_iat_stddev": "double",
    "icmp_type": "bigint",
    "icmp_ipv4_type": "bigint",
}
FEATURES = tuple(FEATURE_TYPES)

# All fields in an export. Timestamps, addresses, ports and protocol details describe a specific
# network rather than flow behaviour, so they are excluded from the features to avoid overfitting.
RAW_TYPES = {
    "flow_start_milliseconds": "bigint",
    "flow_end_milliseconds": "bigint",
    "ipv4_src_addr": "string",
    "l4_src_port": "bigint",
    "ipv4_dst_addr": "string",
    "l4_dst_port": "bigint",
    **FEATURE_TYPES,
    "tcp_win_max_in": "bigint",
    "tcp_win_max_out": "bigint",
    "dns_query_id": "bigint",
    "dns_query_type": "bigint",
    "dns_ttl_answer": "bigint",
    "ftp_command_ret_code": "bigint",
    LABEL: "string",
    "attack": "string",
}


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: Iterable[str], needed_by: str = "the job"):
        self.missing = list(missing)
        super().__init__(
            f"{needed_by} needs columns that the table lacks: {self.missing}"
        )


def require_columns(
    df: DataFrame, names: Iterable[str], needed_by: str = "the job"
) -> None:
    """Raise ``MissingColumnsError`` listing any ``names`` absent from ``df`` (case-sensitive)."""
    existing_columns = set(df.columns)
    if missing := [name for name in names if name not in existing_columns]:
        raise MissingColumnsError(missing, needed_by)


def resolve_columns(df: DataFrame, names: Iterable[str]) -> dict[str, StructField]:
    """Resolve names to schema fields case-insensitively, as header casing varies by exporter."""
    fields_by_name = {field.name: field for field in df.schema}
    fields_by_lower_name = {
        name.lower(): field for name, field in fields_by_name.items()
    }
    resolved = {
        name: fields_by_name.get(name) or fields_by_lower_name.get(name.lower())
        for name in names
    }
    if missing := [name for name, field in resolved.items() if field is None]:
        raise MissingColumnsError(missing)
    return resolved
