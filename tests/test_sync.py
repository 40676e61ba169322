"""CLI tests for syncing stored counts with an inbound directory, using synthetic extracts."""

from datetime import date

import pytest

from arrivalcast import cli
from tests.support import assert_same_rows

MONDAY = date(2019, 3, 4)
TUESDAY = date(2019, 3, 5)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        "Patient_Registration_Time;LOC_NAME",
        *["03/04/2019 08:15:00;North ED"] * 2,
        "03/05/2019 09:00:00;North",
    ]
    (tmp_path / "in" / "_ed.dat").write_text("\n".join(lines))
    return tmp_path / "in"


def test_cli_syncs_directory_and_writes_counts(spark, folder, tmp_path):
    def run_sync(as_of: str, output_name: str):
        path_args = [
            f"--inbound={folder}",
            f"--store={tmp_path / 'store'}",
            f"--output={tmp_path / output_name}",
        ]
        assert (
            cli.main(
                [
                    "sync",
                    *path_args,
                    "--delimiter=;",
                    "--site=North",
                    f"--as-of={as_of}",
                ]
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / output_name))

    assert_same_rows(
        run_sync("2019-03-06", "both"),
        [("North", MONDAY, 9, 2), ("North", TUESDAY, 10, 1)],
    )
    (folder / "_ed.dat").unlink()
    assert run_sync("2019-03-06", "withdrawn").isEmpty()
