"""Tests for rewriting large tables to erase selected users."""

from playlore.plans.erasure import (
    list_personal_data_tables,
    prepare_erasure,
    read_erased,
)
from playlore.sessions.publish import publish_sessions
from playlore.sources.dataset import REPORT_DATE, Dataset
from playlore.storage.history import append_listens
from playlore.storage.warehouse import Warehouse
from tests.support import create_dataframe


def test_bulk_erasure_preserves_all_other_rows(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr("playlore.storage.bulk.MIN_ROWS", 1)
    dataset = Dataset(spark, awkward)
    warehouse = Warehouse(str(tmp_path / "root"))
    append_listens(dataset.listens(), warehouse.history)
    output_dir = warehouse.attributes
    erasure_dir = str(tmp_path / "erasure")
    publish_sessions(
        spark, warehouse.history, dataset.path("tracks"), output_dir, REPORT_DATE
    )
    for table in list_personal_data_tables(warehouse, dataset.path("friends")):
        expected = table.read(spark)
        erased_user = expected.first()[table.user_columns[0]]
        prepare_erasure(
            create_dataframe(spark, "username string", [(erased_user,)]),
            table,
            erasure_dir,
        )
        for column in table.user_columns:
            expected = expected.where(~expected[column].eqNullSafe(erased_user))
        actual = read_erased(spark, table, erasure_dir)
        assert (
            actual.count() == expected.count() > 0
            and actual.exceptAll(expected).count() == 0
        )
