"""Corpus-wide duplicate fingerprint detection with one shuffle and no hot keys.

Fingerprints are first compared locally, within each block of documents. Only one representative of
each has to be compared across blocks. The rest are already known duplicates (`settled`) and get a
`salt` that spreads them across partitions. So however common a fingerprint is, its task receives
about one row per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm import arrays

PROBE_SCHEMA = "fingerprint bigint, salt int, settled boolean"


def build_occurrence_probes(
    key_batch: pa.RecordBatch,
    row_indices: np.ndarray,
    fingerprints: np.ndarray,
    occurrences: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build one probe per distinct row and fingerprint, for `find_duplicate_probes`.

    Each probe includes its row's columns from `key_batch`. `row_indices` must be in ascending
    order. A fingerprint counts once per row unless `occurrences` gives a count for each entry, in
    which case it can be a duplicate within a single row.
    """
    order = np.argsort(fingerprints, kind="stable")
    row_indices = row_indices[order]
    fingerprints = fingerprints[order]
    is_representative = arrays.mark_run_starts(fingerprints)
    is_new = arrays.mark_run_starts(fingerprints, row_indices)
    group_offsets = np.append(np.flatnonzero(is_representative), len(is_representative))
    counts = arrays.totals(
        is_new if occurrences is None else occurrences[order], group_offsets
    )
    is_duplicate = np.repeat(counts > 1, np.diff(group_offsets))
    return _build_probe_batch(
        key_batch,
        row_indices[is_new],
        fingerprints[is_new],
        is_representative[is_new],
        is_duplicate[is_new],
    )


def find_duplicate_probes(probes: DataFrame) -> DataFrame:
    """Return the probes whose fingerprint occurs at least twice."""
    probe_count = F.count("*").over(Window.partitionBy("fingerprint", "salt"))
    flagged_probes = probes.withColumn("settled", F.col("settled") | (probe_count > 1))
    return flagged_probes.filter("settled").drop("salt", "settled")


def build_precedence_probes(
    key_batch: pa.RecordBatch,
    row_indices: np.ndarray,
    fingerprints: np.ndarray,
    check_hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build probes for `find_previously_seen_probes`.

    Like `build_occurrence_probes`, but adds a `check` column that extends the hash to 128 bits.
    `key_batch` must be sorted by `key_id`.
    """
    order = np.argsort(fingerprints, kind="stable")
    order = order[
        arrays.mark_run_starts(
            fingerprints[order], check_hashes[order], row_indices[order]
        )
    ]
    row_indices = row_indices[order]
    fingerprints = fingerprints[order]
    check_hashes = check_hashes[order]
    is_group_start = arrays.mark_run_starts(fingerprints, check_hashes)
    key_ids = key_batch["key_id"].to_numpy()[row_indices]
    is_representative = (
        key_ids == key_ids[is_group_start][np.cumsum(is_group_start) - 1]
    )
    probes = _build_probe_batch(
        key_batch, row_indices, fingerprints, is_representative, ~is_representative
    )
    return probes.append_column("check", pa.array(check_hashes.view(np.int64)))


def find_previously_seen_probes(probes: DataFrame) -> DataFrame:
    """Return the probes whose `fingerprint` and `check` also occur with a smaller `key_id`."""
    min_key_id = F.min("key_id").over(
        Window.partitionBy("fingerprint", "check", "salt")
    )
    flagged_probes = probes.withColumn(
        "settled", F.col("settled") | (min_key_id < F.col("key_id"))
    )
    return flagged_probes.filter("settled").drop("check", "salt", "settled")


def _build_probe_batch(
    key_batch: pa.RecordBatch,
    row_indices: np.ndarray,
    fingerprints: np.ndarray,
    is_representative: np.ndarray,
    is_duplicate: np.ndarray,
) -> pa.RecordBatch:
    salts = np.where(is_representative, 0, row_indices + 1).astype(np.int32)
    columns = [
        *key_batch.take(row_indices).columns,
        fingerprints.view(np.int64),
        salts,
        is_duplicate,
    ]
    return pa.record_batch(
        columns, [*key_batch.schema.names, "fingerprint", "salt", "settled"]
    )
