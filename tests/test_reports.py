"""Statements, corrections, repairs, histories and reports on small hand-made logs.

All records are made up for the tests."""

from __future__ import annotations

import datetime as dt

from keyloom.plans import addresses, bank, logs
from tests.conftest import rows_of, write_logs


def paid(amount, time):
    return f'{{"amount": {amount}, "time": "{time}"}}'


def test_late_transactions_are_booked_on_their_own_day(spark, tmp_path):
    folder = write_logs(str(tmp_path), bank_transactions=[
        (1, "k", paid(50, "2024-03-02T10:00:00Z")), (2, "k", paid(-20, "2024-03-02T23:59:59.999Z")),
        (3, "k", paid(7, "2024-03-01T01:00:00Z")), (4, "k", paid(1, "1969-12-31T23:00:00Z")),
        (5, "k", paid(0, "2024-03-03T00:30:00+01:00")), (6, "k", "no object"), (7, None, paid(9, "2024-03-02T10:00:00Z"))])
    assert rows_of(bank.account_statements(spark, folder)) == [
        ("k", dt.date(1969, 12, 31), 0, 1, 0, 1, 1), ("k", dt.date(2024, 3, 1), 1, 7, 0, 8, 1),
        ("k", dt.date(2024, 3, 2), 8, 50, -20, 38, 3)]


def test_only_equal_texts_of_one_account_are_resends(spark, tmp_path):
    one, two = paid(30, "2024-03-02T10:00:00Z"), paid(-5, "2024-03-02T10:00:00Z")
    folder = write_logs(str(tmp_path), bank_transactions=[
        (1, "a", one), (1, "a", one), (2, "b", one), (3, "a", one), (4, "a", one + " "), (5, "a", two), (6, "a", two), (7, "a", two)])
    assert rows_of(bank.resent_balance_correction(spark, folder)) == [("a", 3, 20, 75, 55)]


def test_repair_takes_the_first_readable_address_ahead(spark, tmp_path):
    def lives(name, at):
        return f'{{"customer_id": "{name}", "customer_name": "{name}", "address_id": {at}}}'

    def place(name):
        return f'{{"address_id": 1, "address_name": {name}}}'

    folder = write_logs(
        str(tmp_path),
        customer_records=[(1, None, lives("early", 1)), (4, None, lives("fine", 1)), (6, None, lives("gone", 1)),
                          (8, None, lives("broken", 1)), (10, None, lives("nameless", 1)), (20, None, lives("never", 1)),
                          (21, None, lives("nowhere", 2))],
        address_changes=[(2, "1", None), (3, "1", place('"first"')), (5, "1", None), (7, "1", "{"), (9, "1", place("null")),
                         (11, "1", place('"third"')), (19, "1", None)])
    want = [(1, "1", "first", "1", "early", "early", 3), (6, "1", None, "1", "gone", "gone", 9),
            (8, "1", None, "1", "broken", "broken", 9)]
    for piece_rows in (1, 3, 1000):
        assert rows_of(addresses.late_address_repair(spark, folder, piece_rows)) == want


def test_directory_shows_the_address_as_it_reads_now(spark, tmp_path):
    folder = write_logs(
        str(tmp_path),
        customer_records=[(1, None, '{"customer_id": "c", "customer_name": "old", "address_id": 1}'),
                          (3, None, '{"customer_id": "c", "address_id": "1"}'), (4, None, '{"customer_id": "d", "address_id": 2}'),
                          (5, None, '{"customer_name": "nobody"}')],
        address_changes=[(2, "1", '{"address_name": "was"}'), (6, "1", '{"address_name": "is"}'), (7, "2", None)])
    assert rows_of(addresses.customer_directory(spark, folder)) == [("c", None, "1", "is"), ("d", None, "2", None)]


def test_values_hold_until_the_next_record(spark, tmp_path):
    folder = write_logs(str(tmp_path), address_changes=[(1, "k", "a"), (2, "k", "a"), (5, "k", None), (6, "k", None), (9, "k", "")],
                        market_info=[(3, "k", "m"), (4, None, "x")], user_profiles=[])
    want = [("address_changes", "k", "", 9, None), ("address_changes", "k", "a", 1, 2), ("address_changes", "k", "a", 2, 5),
            ("market_info", "k", "m", 3, None)]
    for piece_rows in (1, 2, 1000):
        history = logs.table_history(spark, folder, piece_rows)
        assert rows_of(history, "table_name", "key", "value", "valid_from", "valid_to") == want


def test_quality_report_lists_empty_logs(spark, tmp_path):
    names = ("text_lines", "customer_records", "address_changes", "market_orders", "market_info", "purchase_records", "user_profiles")
    folder = write_logs(str(tmp_path), **{name: [] for name in names}, account_amounts=([(1, "a", b"12345678"), (2, None, b"1")], True),
                        colour_lines=[(1, None, "u,Red"), (2, None, "u"), (3, None, None)],
                        bank_transactions=[(1, "a", "{}"), (1, "a", "{}"), (2, None, None)])
    report = {r["table_name"]: tuple(r)[1:6] for r in logs.log_quality_report(spark, folder).collect()}
    assert len(report) == 10 and all(report[name] == (0, 0, 0, 0, 0) for name in names)
    assert report["account_amounts"] == (2, 2, 1, 0, 1) and report["colour_lines"] == (3, 3, 3, 1, 1)
    assert report["bank_transactions"] == (3, 2, 1, 1, 1)
