"""Column names, data types and schemas of the library's tables."""

BENIGN = "BENIGN"
MAX_PORT = 65535

# The 78 measures of a flow record, in the order in which sensors write them.
MEASURE_TYPES = {
    "destination_port": "bigint",
    "flow_duration": "bigint",
    "total_fwd_packets": "bigint",
    "total_backward_packets": "bigint",
    "total_length_of_fwd_packets": "bigint",
    "total_length_of_bwd_packets": "bigint",
    "fwd_packet_length_max": "bigint",
    "fwd_packet_length_min": "bigint",
    "fwd_packet_length_mean": "double",
    "fwd_packet_length_std": "double",
    "bwd_packet_length_max": "bigint",
    "bwd_packet_length_min": "bigint",
    "bwd_packet_length_mean": "double",
    "bwd_packet_length_std": "double",
    "flow_bytes_s": "double",
    "flow_packets_s": "double",
    "flow_iat_mean": "double",
    "flow_iat_std": "double",
    "flow_iat_max": "bigint",
    "flow_iat_min": "bigint",
    "fwd_iat_total": "bigint",
    "fwd_iat_mean": "double",
    "fwd_iat_std": "double",
    "fwd_iat_max": "bigint",
    "fwd_iat_min": "bigint",
    "bwd_iat_total": "bigint",
    "bwd_iat_mean": "double",
    "bwd_iat_std": "double",
    "bwd_iat_max": "bigint",
    "bwd_iat_min": "bigint",
    "fwd_psh_flags": "bigint",
    "bwd_psh_flags": "bigint",
    "fwd_urg_flags": "bigint",
    "bwd_urg_flags": "bigint",
    "fwd_header_length": "bigint",
    "bwd_header_length": "bigint",
    "fwd_packets_s": "double",
    "bwd_packets_s": "double",
    "min_packet_length": "bigint",
    "max_packet_length": "bigint",
    "packet_length_mean": "double",
    "packet_length_std": "double",
    "packet_length_variance": "double",
    "fin_flag_count": "bigint",
    "syn_flag_count": "bigint",
    "rst_flag_count": "bigint",
    "psh_flag_count": "bigint",
    "ack_flag_count": "bigint",
    "urg_flag_count": "bigint",
    "cwe_flag_count": "bigint",
    "ece_flag_count": "bigint",
    "down_up_ratio": "double",
    "average_packet_size": "double",
    "avg_fwd_segment_size": "double",
    "avg_bwd_segment_size": "double",
    "fwd_header_length_2": "bigint",
    "fwd_avg_bytes_bulk": "double",
    "fwd_avg_packets_bulk": "double",
    "fwd_avg_bulk_rate": "double",
    "bwd_avg_bytes_bulk": "double",
    "bwd_avg_packets_bulk": "double",
    "bwd_avg_bulk_rate": "double",
    "subflow_fwd_packets": "bigint",
    "subflow_fwd_bytes": "bigint",
    "subflow_bwd_packets": "bigint",
    "subflow_bwd_bytes": "bigint",
    "init_win_bytes_forward": "bigint",
    "init_win_bytes_backward": "bigint",
    "act_data_pkt_fwd": "bigint",
    "min_seg_size_forward": "bigint",
    "active_mean": "double",
    "active_std": "double",
    "active_max": "bigint",
    "active_min": "bigint",
    "idle_mean": "double",
    "idle_std": "double",
    "idle_max": "bigint",
    "idle_min": "bigint",
}

MEASURE_COLUMNS = tuple(MEASURE_TYPES)
DATA_TYPES = {**MEASURE_TYPES, "label": "string"}
DATA_COLUMNS = tuple(DATA_TYPES)
FIELD_COUNT = len(DATA_COLUMNS)

# The 1-based position of each data column in a delimited line.
COLUMN_POSITIONS = {
    name: position for position, name in enumerate(DATA_COLUMNS, start=1)
}

FORWARD_BYTES = "total_length_of_fwd_packets"
BACKWARD_BYTES = "total_length_of_bwd_packets"
TCP_FLAGS = tuple(name for name in MEASURE_COLUMNS if name.endswith("_flag_count"))

# The columns that most analyses reference by name.
CORE_COLUMNS = (*MEASURE_COLUMNS[:6], "flow_bytes_s", "flow_packets_s", "label")

DATA_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in DATA_TYPES.items())
FLOW_SCHEMA = f"flow_id bigint, file_id bigint, captured_at timestamp, {DATA_SCHEMA}"
LINE_SCHEMA = "line_id bigint, file_id bigint, line_no bigint, line_text string"
CAPTURE_FILE_SCHEMA = (
    "file_id bigint, file_name string, stored_in string, sensor string, capture_hour timestamp, "
    "delivered_at timestamp, field_delimiter string, stated_rows bigint, stated_columns int, quality_notes string"
)
CONNECTION_RECORD_SCHEMA = (
    "record_id bigint, logged_at timestamp, duration bigint, protocol_type string, service string, flag string, "
    "src_bytes bigint, dst_bytes bigint, land int, wrong_fragment int, urgent int, label string"
)

TABLE_SCHEMAS = {
    "flows": FLOW_SCHEMA,
    "flow_csv_lines": LINE_SCHEMA,
    "flow_tsv_lines": LINE_SCHEMA,
    "capture_files": CAPTURE_FILE_SCHEMA,
    "service_records": CONNECTION_RECORD_SCHEMA,
}
