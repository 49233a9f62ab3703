"""The customer history is the same however its files arrive; all customers are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from lakeetl.streaming import customer_history as history

HEADER = [history.KEY, *history.VALUES]
FILES = {
    "Customers_20150101-000.csv": {"1": "A", "2": "B"},
    "Customers_20150201-000.csv": {"1": "A", "2": "C", "3": ""},
    "Customers_20150301-000.csv": {"1": "B", "2": "B", "3": None},
    "Customers_20150301-001.csv": {"1": "A"},
    "Customers_20150401-000.csv": {"1": "A", "2": "B", "3": None},
}
EXPECTED = {
    ("1", "2015-01-01", None, "A"),
    ("2", "2015-01-01", "2015-01-31", "B"), ("2", "2015-02-01", "2015-02-28", "C"), ("2", "2015-03-01", None, "B"),
    ("3", "2015-02-01", "2015-02-28", ""), ("3", "2015-03-01", None, None),
}


def _deliver(folder: str, name: str, customers: dict[str, str | None], age: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(",".join(HEADER) + "\n")
        for key, value in customers.items():
            fields = ['"x, ""y""\nz"'] * (len(HEADER) - 2)
            file.write(",".join([key, "" if value is None else f'"{value}"', *fields]) + "\n")
    when = dt.datetime.now().timestamp() - age * 86400
    os.utime(path, (when, when))


def _versions(frame) -> set:
    rows = frame.collect()
    assert all(r.occupation == 'x, "y"\nz' for r in rows)
    found = {(r.customerkey, str(r.valid_from), r.valid_to and str(r.valid_to), r.prefix) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("runs", [1, 2, 5])
def test_order_and_number_of_runs_do_not_matter(spark, tmp_path, runs):
    source, root, names = str(tmp_path / "in"), str(tmp_path / "out"), sorted(FILES)
    random.Random(runs).shuffle(names)
    for i in range(runs):
        for name in names[i::runs]:
            # Late files may also look old.
            _deliver(source, name, FILES[name], age=30 * i)
        found = history.refresh_customer_history(spark, source, root)
    assert _versions(found) == EXPECTED
    assert _versions(history.refresh_customer_history(spark, source, root)) == EXPECTED


def test_a_stopped_run_leaves_no_trace(spark, tmp_path, monkeypatch):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    first, *rest = reversed(sorted(FILES))
    _deliver(source, first, FILES[first])
    before = _versions(history.refresh_customer_history(spark, source, root))
    for name in rest:
        _deliver(source, name, FILES[name])
    merge = history.merge_versions

    def crash(*args):
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(history, "merge_versions", crash)
    with pytest.raises(Exception, match="made-up crash"):
        history.refresh_customer_history(spark, source, root)
    assert _versions(history.customer_history(spark, root)) == before
    monkeypatch.setattr(history, "merge_versions", merge)
    assert _versions(history.refresh_customer_history(spark, source, root)) == EXPECTED


def test_files_without_a_date_are_reported(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    assert history.customer_history(spark, root).count() == history.files_without_date(spark, root).count() == 0
    for name in ("Customers.csv", "Customers_20151301.csv", "Customers_20150101_new.csv"):
        _deliver(source, name, {"1": "A", "2": "B"})
    _deliver(source, "Customers_20150101.csv", {"1": "A", "": "B"})
    assert _versions(history.refresh_customer_history(spark, source, root)) == {("1", "2015-01-01", None, "A")}
    assert {tuple(r) for r in history.files_without_date(spark, root).collect()} == {
        ("Customers.csv", 2), ("Customers_20151301.csv", 2), ("Customers_20150101_new.csv", 2)
    }
