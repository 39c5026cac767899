"""Tests for selecting users to erase and for table contents after an erasure plan is applied."""

import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from playlore import schemas
from playlore.cli import main
from playlore.plans.erasure import (
    find_closed_or_inactive_users,
    list_personal_data_tables,
    prepare_erasure,
    read_erased,
)
from playlore.sessions.publish import publish_sessions
from playlore.storage import files
from playlore.storage.history import append_listens
from playlore.storage.warehouse import Warehouse
from tests.support import (
    SimulatedJobFailure,
    read_data_files,
    create_dataframe,
    collect_row_counts,
    second,
    stop,
    write_parquet_file,
)

RUN_DATES = (date(2024, 1, 30), date(2024, 1, 31))
SHARED_DAY = second("2024-01-10")
# Ann and Bob share one daily partition. Each also has their own, plus one out-of-range timestamp.
START_TIMES_BY_USER = {
    "ann": [SHARED_DAY, SHARED_DAY + 100, second("2024-01-11"), SHARED_DAY * 10**6],
    "bob": [
        SHARED_DAY,
        SHARED_DAY,
        SHARED_DAY + 100,
        second("2024-01-12"),
        SHARED_DAY * 10**6,
    ],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path / "warehouse"))
    plays = [
        (user, "Abel", "One", start)
        for user, start_times in START_TIMES_BY_USER.items()
        for start in start_times
    ]
    append_listens(create_dataframe(spark, schemas.LISTENS, plays), warehouse.history)
    return warehouse


def apply_swap_plan(plan_file: Path) -> list[str]:
    """Replace or delete the planned folders, as the storage owner would, and return their names."""
    plan = json.loads(plan_file.read_text())
    for folder in plan["folders"]:
        shutil.rmtree(Path(plan["table"], folder))
        if Path(plan["replacement"], folder).exists():
            shutil.copytree(
                Path(plan["replacement"], folder), Path(plan["table"], folder)
            )
    return plan["folders"]


def test_finds_closed_and_inactive_users(spark):
    fetch_errors_by_user = {
        "deleted": ["no such user"],
        "private": ["timeout", "history is private"],
        "back again": ["no such user", None],
        "unlucky": ["timeout"],
    }
    pages = [
        (1, user, 1, None, datetime(2024, 2, 7), error, None)
        for user, errors in fetch_errors_by_user.items()
        for error in errors
    ]
    cutoff = second("2023-11-02")
    last_plays = {
        "silent": cutoff - 1,
        "deleted": 0,
        "just in time": cutoff,
        "only markers": -1,
    }
    plays = [(user, "Abel", "One", start) for user, start in last_plays.items()]
    input_dfs = create_dataframe(spark, schemas.PAGES, pages), create_dataframe(
        spark, schemas.LISTENS, plays
    )
    users_to_erase_df = find_closed_or_inactive_users(*input_dfs, date(2024, 1, 31))
    assert collect_row_counts(users_to_erase_df) == {
        ("deleted",): 1,
        ("private",): 1,
        ("silent",): 1,
    }


def test_applying_swap_plan_removes_only_target_user(spark, warehouse, tmp_path):
    songs = [("Abel", "One", "rock", 100, run_date) for run_date in RUN_DATES]
    catalog_path = write_parquet_file(
        tmp_path / "tracks.parquet", schemas.TRACKS, songs
    )
    for run_date in RUN_DATES:
        publish_sessions(
            spark, warehouse.history, catalog_path, warehouse.attributes, run_date
        )
    friend_rows = [
        ("ann", "bob"),
        ("bob", "ann"),
        ("bob", None),
        ("bob", "Ann"),
        ("bob", "Ann"),
    ]
    write_parquet_file(
        tmp_path / "friends" / "lists.parquet", schemas.FRIENDS, friend_rows
    )
    friends_path, users_path, output_path = (
        str(tmp_path / name) for name in ("friends", "users.txt", "erasure")
    )
    Path(users_path).write_text("ann\n")

    files_before = read_data_files(warehouse.root)
    main(
        [
            "prepare-erasure",
            users_path,
            warehouse.root,
            output_path,
            "--friends",
            friends_path,
        ]
    )
    assert read_data_files(warehouse.root) == files_before

    swapped_folders = {
        plan_file.stem: apply_swap_plan(plan_file)
        for plan_file in Path(output_path).glob("*.json")
    }
    assert (
        len(swapped_folders["listens"]) == 3
        and "year=2024/month=1/day=12" not in swapped_folders["listens"]
    )
    history_table, sessions_table, friends_table = tables = list_personal_data_tables(
        warehouse, friends_path
    )
    remaining_rows = collect_row_counts(
        history_table.read(spark), "username", "start_song"
    )
    assert sorted(remaining_rows.elements()) == [
        ("bob", start) for start in START_TIMES_BY_USER["bob"]
    ]
    remaining_rows = collect_row_counts(sessions_table.read(spark), "username", "data")
    assert remaining_rows == {("bob", run_date): 2 for run_date in RUN_DATES}
    assert collect_row_counts(friends_table.read(spark)) == {
        ("bob", None): 1,
        ("bob", "Ann"): 2,
    }

    main(
        [
            "prepare-erasure",
            users_path,
            warehouse.root,
            output_path,
            "--friends",
            friends_path,
        ]
    )
    assert not any(
        apply_swap_plan(Path(output_path, f"{table.name}.json")) for table in tables
    )


def test_failed_erasure_completes_on_rerun(spark, warehouse, tmp_path, monkeypatch):
    history_table = list_personal_data_tables(warehouse)[0]
    output_path = str(tmp_path / "erasure")
    users_df = create_dataframe(spark, "username string", [("ann",), ("ann",), (None,)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(files, "write_text", stop)
        prepare_erasure(users_df, history_table, output_path)
    assert not list(Path(output_path).glob("*.json"))
    prepare_erasure(users_df, history_table, output_path)
    assert collect_row_counts(
        read_erased(spark, history_table, output_path), "username"
    ) == {("bob",): 5}


def test_erasure_fails_on_missing_table_path(spark, warehouse, tmp_path):
    users_path, output_path, missing_path = (
        str(tmp_path / name) for name in ("users.txt", "erasure", "missing")
    )
    with pytest.raises(SystemExit, match="missing"):
        main(
            [
                "prepare-erasure",
                users_path,
                warehouse.root,
                output_path,
                "--friends",
                missing_path,
            ]
        )
