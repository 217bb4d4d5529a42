import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from orderlake.llm import rows
from orderlake.llm.__main__ import main
from orderlake.llm.digests import digests
from tests.llm.corpus import table


def test_slices_respect_size_limits_and_preserve_all_rows():
    texts = pa.array(["x" * size for size in [0] * 2000 + [50_000] * 9 + [900_000]])
    slices = list(rows.iter_slices(texts))
    assert pa.concat_arrays(slices) == texts
    assert all(
        len(chunk) == 1
        or (len(chunk) <= rows.MAX_SLICE_ROWS and chunk.nbytes <= rows.SLICE_BYTES)
        for chunk in slices
    )


def test_rebatching_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2, 2], [], [2], [2, 3, 4, 5, 6])
    ]
    rebatched = rows.rebatch_by_group(
        iter(batches), "key", lambda batch: np.ones(len(batch), int), budget=2
    )
    assert [batch["key"].to_pylist() for batch in rebatched] == [
        [1],
        [2, 2, 2, 2],
        [3, 4],
        [5],
        [6],
    ]


def test_sanitise_text_replaces_invalid_utf8(spark):
    # Synthetic input with an invalid UTF-8 byte.
    malformed_df = table(spark, [(b"a\xffb",)], "text binary")
    assert malformed_df.select(rows.sanitise_text("text")).first()[0] == "a\ufffdb"


def test_pickled_task_code_runs_without_orderlake_installed():
    script = "import pickle, sys; sys.modules['orderlake'] = None; print(*pickle.load(sys.stdin.buffer)([b'a']))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(digests),
        capture_output=True,
    )
    assert result.stdout.decode().split() == digests([b"a"])


def test_cli_writes_parquet_output(spark, tiny, tmp_path):
    main(["document_digests", tiny, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "doc_id",
        "fingerprint",
    ]
