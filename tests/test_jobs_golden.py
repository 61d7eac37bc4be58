"""Hand-derived cases for each job, on small logs written by the tests."""

from __future__ import annotations

from keyloom.plans import addresses, amounts, bank, colours, words
from tests.conftest import rows_of, write_logs


def test_word_count_sample(spark, tmp_path):
    src = write_logs(str(tmp_path), text_lines=[
        (0, None, "Rain on the harbour wall"), (1, None, "the ferry, the fog"),
    ])
    assert rows_of(words.word_count(spark, src)) == [
        ("ferry", 1), ("fog", 1), ("harbour", 1), ("on", 1), ("rain", 1), ("the", 3), ("wall", 1)]


def test_word_count_odd_lines(spark, tmp_path):
    src = write_logs(str(tmp_path), text_lines=[
        (0, None, "A b."), (1, None, " a"), (2, None, ""), (3, None, "!!"), (4, None, "Café x_1"),
        (5, None, "it's"), (6, None, None), (7, "k", "LOGS Logs"),
    ])
    counts = dict(rows_of(words.word_count(spark, src)))
    assert counts == {"a": 2, "b": 1, "": 2, "caf": 1, "x_1": 1, "it": 1, "s": 1, "logs": 2}
    tokens = rows_of(words.word_tokens(spark, src), "seq", "position", "word")
    assert (1, 0, "") in tokens and (1, 1, "a") in tokens and not [t for t in tokens if t[0] == 3]
    changelog = rows_of(words.word_count_changelog(spark, src), "seq", "position", "word", "count")
    assert [r for r in changelog if r[2] == "logs"] == [(7, 0, "logs", 1), (7, 1, "logs", 2)]


# Made-up colour choices: people who stay, move on, return and send unusable lines.
COLOUR_LINES = [
    (0, None, "Noor,GREEN"), (1, None, "no comma here"), (2, None, "ines,green"), (3, None, "noor,green"),
    (4, None, "ines,purple"), (5, None, "tomas,blue,extra"), (6, None, "ines,blue"), (7, None, None),
    (8, None, "tomas, red"), (9, None, "noor,"), (10, None, ",blue"), (11, None, "ines,green"),
]


def test_favourite_colour_table(spark, tmp_path):
    early = write_logs(str(tmp_path / "a"), colour_lines=COLOUR_LINES[:7])
    assert rows_of(colours.favourite_colour(spark, early)) == [("blue", 2), ("green", 1)]
    every = write_logs(str(tmp_path / "b"), colour_lines=COLOUR_LINES)
    table = rows_of(colours.colour_choice_table(spark, every))
    assert {name: colour for name, colour, _ in table} == {"noor": "green", "ines": "green", "tomas": "blue", "": "blue"}


def test_favourite_colour_changes(spark, tmp_path):
    src = write_logs(str(tmp_path), colour_lines=COLOUR_LINES)
    got = sorted(tuple(r) for r in colours.favourite_colour_changelog(spark, src).collect())
    assert got == [
        (0, 0, "green", 1), (2, 0, "green", 2), (3, 0, "green", 2), (5, 0, "blue", 1), (6, 0, "green", 1),
        (6, 1, "blue", 2), (10, 0, "blue", 3), (11, 0, "blue", 2), (11, 1, "green", 2),
    ]
    deltas = sorted(tuple(r) for r in colours.colour_count_deltas(spark, src).collect())
    assert (3, 0, "green", 0) in deltas and (6, 0, "green", -1) in deltas


# Made-up transactions for the test, covering each coercion and rejection rule.
TRANSACTIONS = [
    (0, "a", '{"name":"a","amount":10,"time":"2024-01-01T00:00:07.179575Z"}'),
    (1, "a", '{"name":"a","amount":-3,"time":"2023-12-31T00:00:00Z"}'),
    (2, "a", '{"name":"a","amount":"12","time":"2024-01-02T00:00:00Z"}'),
    (3, "b", '{"name":"b","amount":3.9,"time":"1969-01-01T00:00:00Z"}'),
    (4, "b", '{"name":"b","amount":null,"time":"2024-01-01T00:00:00Z"}'),
    (5, "b", '{"name":"b","amount":2147483647,"time":"2024-01-01T00:00:00Z"}'),
    (6, None, '{"name":"x","amount":5,"time":"2024-01-01T00:00:00Z"}'),
    (7, "b", '{"name":"b","time":"2024-03-09T16:40:12Z","note":"no amount given"}'),
    (8, "b", '{"name":"b","amount":5,"time":"2024-03-09T16:40:12"}'),
    (9, "b", '{"name":"b","amount":5,"time":1500000000}'),
    (10, "b", '{"name":"b","amount":'),
    (11, "c", None),
    (2, "a", '{"name":"a","amount":"12","time":"2024-01-02T00:00:00Z"}'),
]


def test_bank_balance_sample(spark, tmp_path):
    src = write_logs(str(tmp_path), bank_transactions=TRANSACTIONS)
    assert rows_of(bank.bank_balance(spark, src)) == [
        ("a", 3, 19, "2024-01-02T00:00:00Z"), ("b", 3, 2147483650, "2024-01-01T00:00:00Z")]
    changelog = sorted(tuple(r) for r in bank.bank_balance_changelog(spark, src).collect())
    assert changelog == [
        (0, "a", 1, 10, "2024-01-01T00:00:07.179Z"), (1, "a", 2, 7, "2024-01-01T00:00:07.179Z"),
        (2, "a", 3, 19, "2024-01-02T00:00:00Z"), (3, "b", 1, 3, "1970-01-01T00:00:00Z"),
        (4, "b", 2, 3, "2024-01-01T00:00:00Z"), (5, "b", 3, 2147483650, "2024-01-01T00:00:00Z"),
    ]
    rejects = rows_of(bank.bank_balance_rejects(spark, src), "seq")
    assert rejects == [(7,), (8,), (9,), (10,)]
    decoded = {r["seq"]: r for r in bank.decode_transactions(spark, src).collect()}
    assert sorted(decoded) == [0, 1, 2, 3, 4, 5, 6]
    assert decoded[3]["amount"] == 3 and decoded[6]["key"] is None
    assert str(decoded[3]["event_time"]).startswith("1969-01-01")
    assert rows_of(bank.transactions_per_account(spark, src)) == [("a", 3), ("b", 7)]
    assert rows_of(bank.late_transactions(spark, src), "seq", "key") == [(1, "a")]
    assert rows_of(bank.redelivered_transactions(spark, src)) == [(2, "a", 2)]


def test_bank_balance_json_and_bytes(spark, tmp_path):
    src = write_logs(str(tmp_path), bank_transactions=TRANSACTIONS)
    json_rows = {r["seq"]: r["value"] for r in bank.bank_balance_changelog_json(spark, src).collect()}
    assert json_rows[1] == '{"count":2,"balance":7,"time":"2024-01-01T00:00:07.179Z"}'
    encoded = {bytes(r["key"]).decode(): bytes(r["value"]).decode() for r in bank.encode_balances(spark, src).collect()}
    assert encoded["a"] == '{"count":3,"balance":19,"time":"2024-01-02T00:00:00Z"}'


def test_running_sum_sample(spark, tmp_path):
    def be(n):
        return None if n is None else n.to_bytes(8, "big", signed=True)
    rows = [(0, "a", be(5)), (1, "b", be(2)), (2, "a", be(-7)), (3, "a", None), (4, "a", b"\x00\x01"),
            (5, None, be(9)), (2, "a", be(-7))]
    src = write_logs(str(tmp_path), account_amounts=(rows, True))
    assert sorted(tuple(r) for r in amounts.bank_balance_sum_changelog(spark, src).collect()) == [
        (0, "a", 5), (1, "b", 2), (2, "a", -2)]
    assert rows_of(amounts.bank_balance_sum(spark, src)) == [("a", -2), ("b", 2)]
    encoded = {bytes(r["key"]).decode(): bytes(r["value"]).hex() for r in amounts.encode_amount_sums(spark, src).collect()}
    assert encoded == {"a": "fffffffffffffffe", "b": "0000000000000002"}
    assert rows_of(amounts.decode_amounts(spark, src), "seq") == [(0,), (1,), (2,), (5,)]


def test_address_enrichment_sample(spark, tmp_path):
    # Made-up customers and addresses for the test; every customer names address 7.
    src = write_logs(
        str(tmp_path),
        customer_records=[
            (0, "x", '{"customer_id":"c1","customer_name":"Ann","address_id":7}'),
            (2, None, '{"customer_id":"c2","customer_name":"Bo","address_id":"7"}'),
            (4, None, '{"customer_id":"c3","customer_name":"Cy","address_id":7}'),
            (6, None, '{"customer_id":"c4","customer_name":"Di","address_id":"7"}'),
            (7, None, '{"customer_id":"c5","customer_name":"Ed"}'),
            (8, None, "not json"),
        ],
        address_changes=[
            (1, "7", '{"address_id":7,"address_name":"Oak"}'),
            (3, "7", '{"address_id":"7","address_name":"Elm"}'),
            (5, "7", None),
            (9, "7", '{"address_id":7,"address_name":"Ash"}'),
        ],
    )
    got = rows_of(addresses.customer_address_enrich(spark, src), "seq", "key", "customer_id", "address_name", "address_id")
    assert got == [(0, "7", "c1", None, None), (2, "7", "c2", "Oak", "7"), (4, "7", "c3", "Elm", "7"),
                   (6, "7", "c4", None, None)]
    snap = rows_of(addresses.address_table_snapshot(spark, src))
    assert snap == [("7", '{"address_id":7,"address_name":"Ash"}', 9)]
    assert rows_of(addresses.address_snapshot_as_of(spark, src, upto_seq=4), "key", "seq") == [("7", 3)]
    assert addresses.address_snapshot_as_of(spark, src, upto_seq=5).count() == 0
    assert rows_of(addresses.compact_address_changes(spark, src), "seq", "key") == [(9, "7")]
    json_rows = {r["seq"]: r["value"] for r in addresses.customer_address_enrich_json(spark, src).collect()}
    assert json_rows[0] == '{"address_name":null,"address_id":null,"customer_name":"Ann","customer_id":"c1"}'


def test_customers_per_address_moves(spark, tmp_path):
    src = write_logs(str(tmp_path), customer_records=[
        (0, None, '{"customer_id":"c1","address_id":1}'), (1, None, '{"customer_id":"c2","address_id":1}'),
        (2, None, '{"customer_id":"c1","address_id":"2"}'), (3, None, '{"customer_id":"c2"}'),
        (4, None, '{"address_id":9}'), (5, None, '{"customer_id":"c3","address_id":" 2"}'),
    ])
    assert rows_of(addresses.customers_per_address(spark, src)) == [(" 2", 1), ("1", 0), ("2", 1)]


# Made-up market changelog and orders for the test.
MARKET_INFO = [
    (0, "m1", '{"manufacturer_text":"Acme","model_text":"A","submodel_text":"base"}'),
    (1, "m2", '{"manufacturer_text":"Bolt","model_text":"B","submodel_text":"base"}'),
    (3, "m1", '{"manufacturer_text":"Acme","model_text":"A","submodel_text":"sport"}'),
    (5, "m2", None),
    (6, None, '{"manufacturer_text":"Ghost"}'),
]
MARKET_ORDERS = [
    (2, "m1", '{"order":"o1"}'), (4, "m2", '{"order":"o2"}'), (7, "m3", '{"order":"o3"}'), (8, None, '{"order":"o4"}'),
    (9, "m1", '{"order":{"id":5,"lines":[1, 2]}}'), (9, "m1", '{"order":{"id":5,"lines":[1, 2]}}'),
]
