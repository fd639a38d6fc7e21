"""The map snapshot keeps its parsed tables between calls and loads only what is new."""

import shutil
import tempfile
from pathlib import Path

import pytest

from quayside.plans import vessel_jobs
from tests.compare import rows_of_spark


@pytest.fixture
def growing(spark, small_dir):
    """A folder whose answers are a table of two halves; the second half is still to land."""
    folder = Path(tempfile.mkdtemp(prefix="quayside-test-"))
    shutil.copy(f"{small_dir}/watch_requests.parquet", folder)
    answers = spark.read.parquet(f"{small_dir}/responses.parquet")
    cut = answers.approxQuantile("seq", [0.5], 0.0)[0]
    answers.where(f"seq <= {cut}").repartition(2).write.parquet(f"{folder}/responses.parquet")
    return folder, answers.where(f"seq > {cut}")


def stored_files(store: Path) -> set[str]:
    return {str(f) for f in store.rglob("*") if f.is_file()}


def test_a_later_call_loads_only_new_answers(spark, small_dir, growing):
    folder, later = growing
    store = Path(tempfile.mkdtemp(prefix="quayside-test-"))

    def snapshot(**kept):
        rows = vessel_jobs.vessel_map_snapshot_job(spark, str(folder), **kept)
        return sorted(rows_of_spark(rows, rows.columns), key=repr)

    first = snapshot(store=str(store))
    before = stored_files(store)
    assert snapshot(store=str(store)) == first == snapshot()
    assert stored_files(store) == before

    later.repartition(1).write.mode("append").parquet(f"{folder}/responses.parquet")
    grown = snapshot(store=str(store))
    assert before < stored_files(store)
    whole = vessel_jobs.vessel_map_snapshot_job(spark, small_dir)
    assert grown == sorted(rows_of_spark(whole, whole.columns), key=repr) != first
