"""Message framing for imports: each record belongs to the next end marker in its partition."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import is_finite
from tidemill.functions.times import timestamp_literal, parse_date
from tidemill.operators.documents import decode_json
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordered import block_id, with_row_number, with_running_aggregate
from tidemill.sources.formats import from_rows

END_MARKER = "import_end"
LEDGER_COMMENT = "Import completed"
SALE_COLUMNS = ("sale_id", "product", "amount", "region")

# Sales record fields, followed by end marker fields.
IMPORT_MESSAGE_SCHEMA = """struct<
    id: bigint, product: string, amount: double, region: string,
    type: string, table: string, import_date: string, row_count: bigint
>"""


def encode_imports(sales: DataFrame, table_name: str, num_partitions: int) -> DataFrame:
    """Encode ``SALE_COLUMNS`` as JSON messages with offsets, one import per ``import_date``.

    Each import is contiguous within one partition and ends with a marker carrying its row count.
    """

    def to_json_payload(**fields: Column) -> Column:
        body = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.to_json(body, {"ignoreNullFields": "false"}).alias("payload")

    import_date = F.col("import_date")
    amount = F.when(is_finite(F.col("amount")), F.col("amount"))
    record = to_json_payload(
        id=F.col("sale_id"),
        product=F.col("product"),
        amount=amount,
        region=F.col("region"),
    )
    marker = to_json_payload(
        type=F.lit(END_MARKER),
        table=F.lit(table_name),
        import_date=import_date,
        row_count=F.col("count"),
    )
    messages = (
        sales.select(import_date, F.lit(False).alias("is_marker"), record)
        .union(
            sales.groupBy(import_date).count().select(import_date, F.lit(True), marker)
        )
        .withColumn(
            "partition_id", F.pmod(F.xxhash64(import_date), F.lit(num_partitions))
        )
    )
    sort_columns = ["import_date", "is_marker", "payload"]
    numbered_df = with_row_number(
        messages, "msg_offset", sort_columns, ["partition_id"]
    )
    return numbered_df.select("partition_id", "msg_offset", "payload")


def decode_imports(messages: DataFrame) -> DataFrame:
    """Decode messages into one row per record or end marker, dropping malformed messages."""
    return decode_json(messages, "payload", IMPORT_MESSAGE_SCHEMA).select(
        "partition_id",
        "msg_offset",
        F.col("body.type").eqNullSafe(END_MARKER).alias("is_marker"),
        F.col("body.id").alias("sale_id"),
        "body.product",
        "body.amount",
        "body.region",
        F.col("body.table").alias("table_name"),
        parse_date(F.col("body.import_date")).alias("last_import_date"),
        F.col("body.row_count").alias("declared_rows"),
    )


def decode_markers(messages: DataFrame) -> DataFrame:
    """Decode only the end markers, prefiltering payloads to avoid parsing every record."""
    payload = F.col("payload")
    # A marker's payload contains its type literally, unless some letters are Unicode-escaped.
    candidates = messages.filter(
        payload.contains(END_MARKER) | payload.contains("\\u00")
    )
    return decode_imports(candidates).filter("is_marker")


def filter_pending_entries(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return entries after the last marker offset recorded in the ledger for their partition."""
    joined_df = lookup_join(entries, _get_last_loaded_offsets(ledger), ["partition_id"])
    return joined_df.filter(_is_pending()).select(*entries.columns)


def filter_completed_entries(
    entries: DataFrame, markers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return pending entries up to and including the latest new marker in their partition."""
    last_markers = markers.groupBy("partition_id").agg(
        F.max("msg_offset").alias("last_marker")
    )
    offset_ranges = last_markers.join(
        _get_last_loaded_offsets(ledger), "partition_id", "left"
    )
    return (
        lookup_join(entries, offset_ranges, ["partition_id"], "inner")
        .filter(_is_pending() & (F.col("msg_offset") <= F.col("last_marker")))
        .select(*entries.columns)
    )


def assign_marker_offsets(entries: DataFrame) -> DataFrame:
    """Add ``marker_offset``, the offset of each entry's end marker (null until it arrives)."""
    return with_running_aggregate(
        entries,
        "marker_offset",
        "min",
        F.when(F.col("is_marker"), F.col("msg_offset")),
        order_by=[F.desc("msg_offset")],
        partition_by=["partition_id"],
        slice_by=-block_id("msg_offset"),
    )


def get_completed_sales(framed_df: DataFrame) -> DataFrame:
    """Return the sales records whose end marker has arrived."""
    return framed_df.filter(
        ~F.col("is_marker") & F.col("marker_offset").isNotNull()
    ).select("partition_id", "msg_offset", "marker_offset", *SALE_COLUMNS)


def build_ledger_entries(framed_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build one ledger row per end marker, with the declared and actual row counts."""
    marker_metadata = F.struct("table_name", "last_import_date", "declared_rows")
    imports = (
        framed_df.filter(F.col("marker_offset").isNotNull())
        .groupBy("partition_id", "marker_offset")
        .agg(
            F.max(F.when(F.col("is_marker"), marker_metadata)).alias("marker"),
            F.count_if(~F.col("is_marker")).alias("actual_rows"),
        )
    )
    return imports.select(
        "partition_id",
        "marker_offset",
        "marker.table_name",
        "marker.last_import_date",
        timestamp_literal(as_of).alias("load_timestamp"),
        "marker.declared_rows",
        "actual_rows",
        F.col("marker.declared_rows")
        .eqNullSafe(F.col("actual_rows"))
        .alias("counts_match"),
        F.lit(LEDGER_COMMENT).alias("import_comment"),
    )


def build_freshness_alerts(
    ledger: DataFrame, expected_tables: Sequence[str], check_date: date
) -> DataFrame:
    """Build an alert for each expected or already imported table with no ``check_date`` import."""
    expected_df = from_rows(
        ledger.sparkSession, [[name] for name in expected_tables], "table_name string"
    )
    is_fresh = F.bool_or(F.col("last_import_date").eqNullSafe(check_date))
    message = F.format_string(
        f"Table %s has no import dated {check_date}.", "table_name"
    )
    return (
        ledger.select("table_name", "last_import_date")
        .filter(F.col("table_name").isNotNull())
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(is_fresh.alias("fresh"))
        .filter(~F.col("fresh"))
        .select(
            "table_name",
            F.lit(check_date).alias("check_date"),
            message.alias("message"),
        )
    )


def _get_last_loaded_offsets(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("partition_id").agg(F.max("marker_offset").alias("loaded_to"))


def _is_pending() -> Column:
    return F.col("loaded_to").isNull() | (F.col("msg_offset") > F.col("loaded_to"))
