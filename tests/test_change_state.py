"""Test that change stream state stays compact and lossless, using synthetic changes."""

import pyarrow.parquet as pq

from scoopflow.sources.store import Store
from scoopflow.streaming import histories
from scoopflow.streaming.runner import start_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_rows,
    write_files_to_folder,
)

SCHEMA = "seq BIGINT, id_pedido BIGINT, note STRING"


def run_history_stream(spark, folder, *batches):
    """Restart the stream for each batch; return the batch outputs and the final state row count."""
    store = Store(spark, str(folder / "store"))
    outputs = []

    def collect_batch(batch_df, marks):
        outputs.append(
            collect_rows(batch_df.select("seq", "id_pedido", "note", "is_new"))
        )
        store.commit(marks=marks)

    for n, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(rows, SCHEMA),
            f"{write_files_to_folder({}, folder / 'in')}/{n}.parquet",
        )
        stream_df = spark.readStream.schema(SCHEMA).parquet(f"{folder}/in")
        query = start_stream(
            histories.with_histories(stream_df), store, "notes", collect_batch
        )
        query.awaitTermination()
    return outputs, query.lastProgress.stateOperators[0].numRowsTotal


def test_sparse_order_ids_share_state_rows(spark, tmp_path):
    rows = [(n, 300 * n, None) for n in range(1000)]
    (output,), n_state_rows = run_history_stream(spark, tmp_path, rows)
    assert_same_rows(output, [(*row, True) for row in rows])
    assert n_state_rows < len(rows) / 10


def test_state_round_trip_preserves_line_breaks(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    notes = ["a\nb", "\r\n", "\\n", "\x85 ", "", None, "ñ\x00"]
    initial = [(n, 1, note) for n, note in enumerate(notes)]
    new = [(8, 1, "\n"), (9, 2, "")]
    outputs, _ = run_history_stream(spark, tmp_path, initial, new + initial)
    assert_same_rows(outputs[1], [(*row, row in new) for row in initial + new])
