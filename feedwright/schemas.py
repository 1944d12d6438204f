"""Control table schemas, and constants for the status, metric and check names stored in them."""

TABLES = {
    "landing_files": "file_id BIGINT, folder STRING, file_name STRING, modified_at TIMESTAMP_NTZ",
    "landing_lines": "file_id BIGINT, line_pos BIGINT, line STRING",
    "mainframe_blocks": "file_id BIGINT, block_no BIGINT, feed STRING, payload BINARY",
    "load_requests": """
        unique_id BIGINT, dataset_id STRING, destination_path STRING, processing_priority STRING,
        table_name STRING, delimiter STRING""",
    "request_status": """
        refid BIGINT, status STRING, rec_insert_date TIMESTAMP_NTZ, dataset_id STRING, table_name STRING""",
    "audit_metrics": """
        refid BIGINT, dataset_id STRING, data_location STRING, object_name STRING, chk_type STRING,
        chk_value STRING, rec_insert_date TIMESTAMP_NTZ""",
    "check_results": """
        refid BIGINT, check_name STRING, source_value STRING, target_value STRING, status STRING,
        rec_insert_date TIMESTAMP_NTZ""",
    "dataset_loads": """
        sourceid STRING, delivery_ts TIMESTAMP_NTZ, dqc_ts TIMESTAMP_NTZ, dq_row_cnt BIGINT,
        ingestion_ts TIMESTAMP_NTZ, ingestion_row_cnt BIGINT, entity_cnt BIGINT""",
    "table_defs": """
        tableid BIGINT, table_name STRING, table_description STRING, table_dataset STRING,
        table_delimiter STRING, table_data_file_format STRING, header_count INT, footer_count INT,
        load_type STRING, raw_table_name STRING, copybook STRING""",
    "column_defs": """
        tableid BIGINT, column_id INT, column_name STRING, column_description STRING,
        column_datatype STRING, column_position STRING, date_format STRING, source_column_name STRING""",
    "dataset_tables": """
        dataset STRING, table_name STRING, datafile_location STRING, data_year INT, stage_db STRING,
        final_db STRING, source_dataset STRING""",
    "dataset_catalog": """
        sourceid STRING, dataset STRING, source_name STRING, landing_path STRING, update_frequency STRING,
        refresh_type STRING, security_classification STRING, region STRING, country STRING,
        data_dictionary_path STRING, data_transformation_rules STRING, exploration STRING,
        entity_table STRING, entity_field STRING""",
}

# Load request statuses.
RECEIVED = "Received"
STARTED = "Started"
LOAD_STARTED = "DI Started"
COMPLETED = "Completed"
FAILED = "Failed"
INVALID_PRIORITY = "Failed - invalid priorityflag"
NO_METADATA = "Failed - Technical Metadata is not available"

# Metric and check names used in the metric and result ledgers.
FILE_RECORDS = "FILERECORDCOUNT"
FILE_COLUMNS = "FILECOLUMNCOUNT"
TABLE_RECORDS = "IMPALARECCOUNT"
TABLE_COLUMNS = "IMPALACOLUMNCOUNT"
SENDER_RECORDS = "SASRECORDCOUNT"
SENDER_COLUMNS = "SASCOLUMNCOUNT"
TYPE_CHECK = "DATATOSCHEMACHECK"
HEADER_CHECK = "HEADERCHECK"
STORED_ROWS_CHECK = "STOREDROWSCHECK"
SOURCE_HEADER_CHECK = "SOURCEHEADERCHECK"
LOCATION_CHECK = "EXTERNALTABLOC"
FINAL_RESULT = "FINALRESULT"
RECORD_COUNT_CHECK = f"{FILE_RECORDS}-{TABLE_RECORDS}"
COLUMN_COUNT_CHECK = f"{FILE_COLUMNS}-{TABLE_COLUMNS}"

# Surrogate key that may appear in a table definition but never in the source files.
SURROGATE_COLUMN = "ORACLE_ID"

# Partition columns shared by all curated tables.
PARTITION_COLUMNS = ("data_year", "data_source")
