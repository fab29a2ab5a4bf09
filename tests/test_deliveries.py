"""Change feed and intake of changing files, each with a stop in between."""

from __future__ import annotations

import pytest

from marketlake.jobs import intake
from marketlake.sources import partitioned as parts


def test_files_with_changing_columns_and_broken_records(spark, tmp_path, monkeypatch):
    """The records are made up for the test; some have too few or too many fields."""
    (tmp_path / "a.csv").write_text('id,name\n1,"x, ""y"""\n2\n3,\n3,\n4,z,9\n')
    (tmp_path / "b.csv").write_text('extra,name,id\n"two\nlines", é ,05\n"",,6\n7,8\n')
    (tmp_path / "c.csv").write_text("id,name\n")
    take = lambda name: intake.take_in(spark, "t_intake", "t", f"{tmp_path}/{name}")
    assert take("a.csv")
    monkeypatch.setattr(parts, "record", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        take("b.csv")
    monkeypatch.undo()
    assert take("b.csv") and take("c.csv") and not take("a.csv")
    rows = intake.taken_in(spark, "t_intake", "t").select("id", "name", "extra", "_source_file").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        ("1", 'x, "y"', None, "a.csv"), ("3", None, None, "a.csv"), ("3", None, None, "a.csv"),
        ("05", " é ", "two\nlines", "b.csv"), ("6", None, "", "b.csv")], key=repr)
    aside = intake.set_aside(spark, "t_intake", "t").select("record", "_source_file").collect()
    assert sorted(map(tuple, aside)) == [("2", "a.csv"), ("4,z,9", "a.csv"), ("7,8", "b.csv")]
