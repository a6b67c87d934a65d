from __future__ import annotations

import pytest
from riskloom.sources.tables import write_parquet


@pytest.mark.parametrize("write", [write_parquet])
@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_does_not_overwrite_non_table_path(six_payments, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write(six_payments, str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("write", [write_parquet])
def test_overwrites_partial_or_complete_table(six_payments, tmp_path, write):
    (tmp_path / "_temporary").mkdir()
    assert write(six_payments, str(tmp_path)).count() == 6
    assert write(six_payments.limit(2), str(tmp_path)).count() == 2
