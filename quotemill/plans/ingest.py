"""Named queries for extraction, transformation and loading."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.times import batch_time, parse_time
from quotemill.ingest import audit, extract, load
from quotemill.ingest.snapshots import snapshot_elements
from quotemill.ingest.transform import transform
from quotemill.jobs import corrections, database
from quotemill.jobs import ingest as jobs
from quotemill.plans import inputs
from quotemill.schemas import OBSERVATION_SCHEMA, RECORD_POSITION_SCHEMA, TIME_COLUMNS
from quotemill.sources.database import DatabaseTable, embedded_database
from quotemill.sources.endpoint import RecordedEndpoint
from quotemill.sources.landing import read_landing, with_original_file_names
from quotemill.sources.scratch import Scratch, materialize
from quotemill.sources.tables import read_batches, read_table, write_and_read_batches


def _create_recorded_endpoint(spark: SparkSession, data_dir: str) -> RecordedEndpoint:
    return RecordedEndpoint(read_table(spark, data_dir, "api_responses"))


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_snapshots")


def _read_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_records")


def market_pages_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's pages with their successful fetch attempt and record count."""
    endpoint = _create_recorded_endpoint(spark, data_dir)
    return extract.fetch_pages(
        endpoint.pages(), endpoint, Scratch(spark, "replies")
    ).drop("body")


def extract_market_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every page of each run, with retries, and land the complete runs as raw files."""
    endpoint = _create_recorded_endpoint(spark, data_dir)
    return jobs.extract(endpoint.pages(), endpoint, inputs.output(spark, "landing"))


def raw_landing_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction, read the landed files back and return their record counts."""
    endpoint = _create_recorded_endpoint(spark, data_dir)
    landing_dir = inputs.output(spark, "landing")
    jobs.extract(endpoint.pages(), endpoint, landing_dir)
    return audit.file_audit(read_landing(spark, landing_dir)).selectExpr(
        "batch_id", "page", "elements as records_count"
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request outcomes for the market endpoint per day."""
    return audit.fetch_reliability(read_table(spark, data_dir, "api_responses"))


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file is readable, along with its record count."""
    landing_dir = inputs.create_landing_folder(spark, data_dir)
    return with_original_file_names(
        audit.file_audit(read_landing(spark, landing_dir)), landing_dir
    )


def json_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every element of every landed file as a JSON string."""
    elements_df = snapshot_elements(inputs.read_landed_files(spark, data_dir))
    return elements_df.filter("pos is not null").selectExpr(
        *RECORD_POSITION_SCHEMA, "to_json(element) as record"
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types received from the source, and when they were seen."""
    return audit.schema_drift(_read_snapshots(spark, data_dir))


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the raw values of numeric fields to numbers."""
    return audit.coerced_numbers(_read_snapshots(spark, data_dir)).drop("value")


def number_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize type coercion outcomes for each numeric field."""
    return audit.coercion_audit(_read_snapshots(spark, data_dir))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived snapshots into typed records without writing any output."""
    return transform(_read_snapshots(spark, data_dir)).records


def reject_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records accepted and rejected by the transform per batch."""
    return transform(_read_snapshots(spark, data_dir)).batch_counts


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records rejected by the transform and return them with their rejection reasons."""
    rejected_df = transform(_read_snapshots(spark, data_dir)).rejected
    return write_and_read_batches(rejected_df, inputs.output(spark, "quarantine")).drop(
        "element_json"
    )


def processed_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processed records as JSON files, including null fields, and read them back with their schema."""
    return write_and_read_batches(
        _read_processed_records(spark, data_dir),
        inputs.output(spark, "processed"),
        "json",
    )


def transform_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the landed files into processed JSON, quarantining invalid files and records."""
    warehouse = inputs.warehouse(spark)
    with Scratch(spark, "transform") as scratch:
        transformed = transform(inputs.read_landed_files(spark, data_dir)).kept_in(
            scratch
        )
        jobs.write_transformed(transformed, warehouse)
    return read_batches(
        spark, warehouse.processed, dict(transformed.records.dtypes), "json"
    )


def run_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's run start time, parsed from its batch ID, and its arrival time."""
    return _read_snapshots(spark, data_dir).select(
        "file_name", "batch_id", batch_time("batch_id").alias("started_at"), "landed_at"
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp strings of each processed record, returning null for invalid values."""
    return _read_processed_records(spark, data_dir).select(
        *RECORD_POSITION_SCHEMA,
        *(parse_time(name).alias(name) for name in TIME_COLUMNS)
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each processed record to the history schema and flag whether it is valid."""
    return load.conform(_read_processed_records(spark, data_dir)).selectExpr(
        *RECORD_POSITION_SCHEMA, *OBSERVATION_SCHEMA, "is_valid"
    )


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every processed value that violates a history table constraint."""
    return load.list_violations(load.conform(_read_processed_records(spark, data_dir)))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an ID to each processed record, continuing from the last ID in the history table."""
    last_id = inputs.warehouse(spark, inputs.history(spark, data_dir)).history.last_id()
    return load.assign_ids(
        _read_processed_records(spark, data_dir)
        .select(*RECORD_POSITION_SCHEMA)
        .distinct(),
        last_id,
        Scratch(spark, "ids"),
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load processed JSON into the history table, atomically per batch, and return the loaded rows."""
    warehouse = inputs.warehouse(spark, inputs.history(spark, data_dir))
    jobs.load(processed_json_sink(spark, data_dir), warehouse)
    return warehouse.history.batches()


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load processed records, quarantining only those that violate a constraint, and return counts per batch."""
    warehouse = inputs.warehouse(spark)
    jobs.load(_read_processed_records(spark, data_dir), warehouse, lenient=True)
    return jobs.load_outcomes(warehouse)


def quarantine_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load processed records, reload rejected batches with corrections, and report each rejected record's outcome."""
    warehouse = inputs.warehouse(spark, inputs.history(spark, data_dir))
    jobs.load(_read_processed_records(spark, data_dir), warehouse)
    corrections.reload_corrected(
        read_table(spark, data_dir, "record_corrections"), warehouse
    )
    return corrections.quarantine_report(warehouse)


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incremental batch to the history table and read the table back."""
    history = inputs.warehouse(spark, inputs.history(spark, data_dir)).history
    history.append(read_table(spark, data_dir, "history_increment"), "increment")
    return history.read()


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run from the endpoint into the history table and return its reconciliation counts."""
    endpoint = _create_recorded_endpoint(spark, data_dir)
    return jobs.hourly_ingest(
        endpoint.pages(),
        endpoint,
        inputs.warehouse(spark, inputs.history(spark, data_dir)),
    )


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty history table from the landing folder and return reconciliation counts per batch."""
    return jobs.backfill(
        inputs.create_landing_folder(spark, data_dir), inputs.warehouse(spark)
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived snapshots and read the counts back from the nested JSON run reports."""
    warehouse = inputs.warehouse(spark)
    jobs.load_files(_read_snapshots(spark, data_dir), warehouse)
    reports_df = read_batches(spark, warehouse.run_reports, jobs.RUN_REPORT, "json")
    return reports_df.select(
        "batch_id", "extraction.*", "transformation.*", "loading.*"
    ).drop("load_timestamp")


def database_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the history table into an embedded database and read it back."""
    with embedded_database(spark) as url:
        table = DatabaseTable(url, "price_history", connections=4)
        table.append(inputs.history(spark, data_dir))
        return materialize(table.read(spark), "database")


def database_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history table in an embedded database, load processed records, and report on each batch."""
    with embedded_database(spark) as url:
        table = DatabaseTable(url, "price_history", connections=4)
        database.create_history(table, inputs.history(spark, data_dir))
        batches = database.load_into_database(
            _read_processed_records(spark, data_dir), table
        )
        return database.with_batch_overviews(
            batches, database.release_from_database(table, inputs.warehouse(spark))
        )
