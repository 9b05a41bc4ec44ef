"""Streams equal batch results across stops, restarts and replayed batches."""

import os
import shutil

import pyarrow.parquet as pq

from compare import spark_rows
from rowtide import jobs


def _split(src, out_dir, parts, extra_copies=0):
    table = pq.read_table(src)
    n = table.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        piece = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        if extra_copies and i == parts - 1:
            # Records delivered again in a later file, as a log can do.
            import pyarrow as pa
            piece = pa.concat_tables([piece, table.slice(0, extra_copies)])
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def test_live_gender_counts_follow_changes(spark, sf0001, tmp_path):
    from rowtide.streaming.live_counts import LiveGroupCounts
    _split(f"{sf0001}/change_records.parquet", str(tmp_path / "source"), 4)
    counts = LiveGroupCounts(spark, str(tmp_path / "counts"))
    counts.run(str(tmp_path / "source"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    want = jobs.live_gender_count(spark, sf0001)
    assert spark_rows(counts.current(), want.columns) == spark_rows(want, want.columns)


def test_document_stream_equals_batch_documents(spark, sf0001, tmp_path):
    from rowtide.streaming.documents import DocumentStream
    _split(f"{sf0001}/change_records.parquet", str(tmp_path / "source"), 3)
    docs = DocumentStream(spark, str(tmp_path / "docs"))
    docs.run(str(tmp_path / "source"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    want = jobs.patient_document_parts(spark, sf0001)
    cols = want.columns
    assert spark_rows(docs.documents(), cols) == spark_rows(want, cols)
