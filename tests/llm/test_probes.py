"""Test that a hot fingerprint shared by many documents does not cause data skew."""

import numpy as np
import pyarrow as pa

from tiffin.llm import probes

ROW_INDICES = np.arange(900)
FINGERPRINTS = np.where(ROW_INDICES % 3 == 0, 7, 1000 + ROW_INDICES).astype(np.uint64)


def test_occurrence_probes_leave_one_copy_per_block_unsalted():
    doc_keys = pa.record_batch({"key_id": ROW_INDICES})
    result = probes.build_occurrence_probes(
        doc_keys, ROW_INDICES, FINGERPRINTS
    ).to_pandas()
    assert (
        len(result) == len(ROW_INDICES)
        and result.groupby(["fingerprint", "salt"]).size().max() == 1
    )
    assert (result.settled == (result.fingerprint == 7)).all()
    assert set(result.fingerprint[result.salt == 0]) == set(FINGERPRINTS)


def test_precedence_probes_leave_only_min_id_per_block_unresolved():
    doc_keys = pa.record_batch({"key_id": ROW_INDICES // 4})
    result = probes.build_precedence_probes(
        doc_keys, ROW_INDICES, FINGERPRINTS, FINGERPRINTS
    ).to_pandas()
    hot_probes = result[result.fingerprint == 7]
    assert hot_probes.key_id[hot_probes.salt == 0].tolist() == [0, 0]
    assert (hot_probes.settled == (hot_probes.key_id > 0)).all()
