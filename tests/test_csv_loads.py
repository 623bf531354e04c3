"""CSV deliveries: header spellings, refused files, and file order of rows with line breaks."""

from __future__ import annotations

from datetime import datetime

from kasira.plans.csv_loads import load_csv_files
from kasira.sources.tables import VersionedTable


def deliver(path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_refused_file_changes_no_table(spark, tmp_path):
    # Made-up channels: the second delivery has a header that nobody declared.
    good = deliver(tmp_path / "good.csv", "channel_name,channel_id", '"Mobile\nBanking, new",1', "ATM,1", ",2")
    bad = deliver(tmp_path / "bad.csv", "channel_name,channel_id,colour", "ATM,1,red")
    first = load_csv_files(spark, {"a": ("bank_channels", good)}, str(tmp_path / "out")).first()
    assert (first.accepted, first.rows_read, first.rows_loaded) == (True, 3, 2)
    assert (first.null_fields, first.text_characters) == (3 * 4 + 1, len("Mobile\nBanking, newATM"))
    second = load_csv_files(spark, {"b": ("bank_channels", bad)}, str(tmp_path / "out"), loaded_at=datetime(2026, 2, 1))
    assert second.first().unknown_headers == ["colour"]
    table = VersionedTable(spark, str(tmp_path / "out" / "dim_channels"))
    assert table.published_versions() == ["20260101T000000"]
    assert {r.channel_id: r.channel_name for r in table.read().collect()} == {1: "ATM", 2: None}
