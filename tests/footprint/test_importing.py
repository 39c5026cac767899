"""Tests for importing a large listening history."""

from collections import Counter

from playlore.plans.importing import import_history
from playlore.storage import bulk
from playlore.storage.history import read_listens
from tests.support import collect_row_counts, write_tables


def test_large_history_is_shuffled_in_batches_and_written_to_few_files(
    spark, tmp_path, monkeypatch
):
    calls, original_shuffle = [], bulk._in_parcels
    monkeypatch.setattr(
        bulk, "_in_parcels", lambda *args: calls.append(1) or original_shuffle(*args)
    )
    rows = [(f"u{n % 50}", "Abel", f"t{n % 7}", n * 8) for n in range(108_000)]
    rows += [("odd", None, "", start) for start in (-1, -1, 10**12, 2**62)]
    export_dir = write_tables(tmp_path / "export", listens=rows)
    warehouse = import_history(spark, export_dir, str(tmp_path / "root"))
    assert calls == [1]
    assert collect_row_counts(read_listens(spark, warehouse.history)) == Counter(rows)
    assert len(list((tmp_path / "root").rglob("part-*.parquet"))) == 13
