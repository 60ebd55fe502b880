"""CSV files read back with equal values."""

from __future__ import annotations

import pytest

from tidepool.plans.purchases import PURCHASE_ROW, load_purchase_csv
from tidepool.sinks.files import write_csv
from tidepool.sources.files import read_csv

#: Made-up names with everything that has a meaning in CSV.
TEXTS = [None, "", " ", " a ", "a,b", 'say "hi"', '"', "back\\slash", "\\", '\\"x', "line\nbreak", "cr\rx", "crlf\r\ny", "é日本", "#no comment", "null", "\t", "'", '"quoted"', "\n"]


def test_every_text_survives_and_a_second_load_replaces_the_table(spark, tmp_path):
    rows = [(i, text, TEXTS[-i], i if i % 3 else None) for i, text in enumerate(TEXTS)]
    write_csv(spark.createDataFrame(rows, PURCHASE_ROW), str(tmp_path / "files"), rows_per_file=6)
    for _ in range(2):
        table = load_purchase_csv(spark, str(tmp_path / "files"), str(tmp_path / "table"))
        assert sorted(map(tuple, table.collect()), key=lambda r: r[0]) == rows


def test_hand_written_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id, n\n1, 2\n3,\n')
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "a.csv"), "id int, n int", trim=True).collect()] == [(1, 2), (3, None)]
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "a.csv"), "id int, other int", trim=True).collect()
