"""Jobs that load marker-delimited imports and monitor the import ledger."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import timestamp_literal
from tidemill.plans.workspace import materialize
from tidemill.sources.tables import Layout, StoredTable
from tidemill.sources.topics import FolderTopic, Topic
from tidemill.streaming.runs import run_batches
from tidemill.workloads.imports.framing import (
    SALE_COLUMNS,
    filter_completed_entries,
    get_completed_sales,
    decode_imports,
    encode_imports,
    assign_marker_offsets,
    build_freshness_alerts,
    build_ledger_entries,
    filter_pending_entries,
)

_SALES_LAYOUT = Layout(sort_by=["sale_id"])
_LEDGER_LAYOUT = Layout(sort_by=["table_name", "last_import_date"])


def send_imports(
    sales: DataFrame,
    topic: Topic,
    table_name: str,
    as_of: datetime,
    num_partitions: int = 64,
) -> None:
    """Publish sales as one import per import_date, each followed by an end marker.

    The other input columns are sale_id, product, amount and region. Requires a ``FolderTopic``,
    because a broker would not preserve message order across concurrent tasks.
    """
    if not isinstance(topic, FolderTopic):
        raise TypeError("imports can only be sent to a folder of messages")
    last_offset = topic.create().read().agg(F.max("msg_offset")).first()[0] or 0
    metadata = {
        "msg_offset": F.col("msg_offset") + last_offset,
        "arrived_at": timestamp_literal(as_of),
    }
    topic.publish(
        encode_imports(materialize(sales), table_name, num_partitions).withColumns(
            metadata
        )
    )


def transfer_sales(
    source_df: DataFrame,
    topic: Topic,
    sales: StoredTable,
    ledger: StoredTable,
    checkpoint: str,
    as_of: datetime,
    table_name: str = "customer.sales",
) -> None:
    """Publish sales to a topic as daily imports, then load them into the sales table."""
    send_imports(source_df, topic, table_name, as_of)
    load_marked_imports(topic, sales, ledger, checkpoint, as_of)


def load_marked_imports(
    topic: Topic,
    sales: StoredTable,
    ledger: StoredTable,
    checkpoint: str,
    as_of: datetime,
    trigger_interval: str | None = None,
) -> None:
    """Stage streamed sales until their end marker arrives, then load them and update the ledger.

    Pending records are staged once in the checkpoint directory, however many micro-batches the
    import spans. The ledger tracks the last loaded offset of each partition.
    """
    entries = decode_imports(topic.stream())
    staging_table = StoredTable(topic.spark, f"{checkpoint}/staged")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        staging_table.append(batch_df, batch_label)
        markers = staging_table.read_labelled(batch_label).filter("is_marker")
        if not markers.isEmpty():
            completed_df = filter_completed_entries(
                staging_table.read(), markers, ledger.read_before(batch_label)
            )
            framed_df = materialize(assign_marker_offsets(completed_df))
            sales.append(get_completed_sales(framed_df), batch_label)
            ledger.append(build_ledger_entries(framed_df, as_of), batch_label)
        staging_table.compact(lambda df: filter_pending_entries(df, ledger.read()))

    staging_table.create(entries.schema)
    template_df = assign_marker_offsets(staging_table.read())
    sales.create(get_completed_sales(template_df).schema, _SALES_LAYOUT)
    ledger.create(build_ledger_entries(template_df, as_of).schema, _LEDGER_LAYOUT)
    run_batches(entries, process_batch, f"{checkpoint}/position", trigger_interval)


def rebuild_ledger(topic: Topic, ledger: StoredTable, as_of: datetime) -> None:
    """Rebuild the import ledger from all messages retained in the topic."""
    # Materialize because framing reads its input twice. The ledger only needs each sales
    # record's partition and offset, so drop the sale columns first.
    entries = materialize(decode_imports(topic.read()).drop(*SALE_COLUMNS))
    ledger.replace(
        build_ledger_entries(assign_marker_offsets(entries), as_of),
        layout=_LEDGER_LAYOUT,
    )


def check_freshness(
    ledger: DataFrame,
    alerts: StoredTable,
    check_date: date,
    expected_tables: Sequence[str] = (),
) -> None:
    """Write an alert for every table without an import on the check date. No email is sent."""
    alerts.replace(build_freshness_alerts(ledger, expected_tables, check_date))
