"""A synthetic ledger dominated by edge cases.

It has ties at every threshold, missing and infinite numbers, negative steps, names that sort differently by code
point and by UTF-16 code unit, a hot key (one account sends a third of all rows), and a day that overflows the queue.
"""

import math
import random
from datetime import UTC, datetime

from tests.helpers import tx

HUB_ACCOUNT = "C-hub"
EDGE_CASE_NAMES = [None, "", " C1", "c1", "Ｃ1", "😀", "C:1", 'C"1,', "C" * 300]
AMOUNTS = [
    0.1,
    0.2,
    90.0,
    1000.0,
    99_999.99,
    100_000.0,
    100_000.01,
    180_000.0,
    199_999.99,
    200_000.0,
    750_000.35,
]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -250.5]
TYPES = (
    ["TRANSFER"] * 9
    + ["CASH_OUT"] * 7
    + ["PAYMENT", "CASH_IN", "DEBIT", "transfer", None]
)

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,memo"
# Synthetic CSV exports with deliberately malformed lines.
EXPORTS = {
    "b 100%=+.csv": [
        "",
        " \t",
        "\ufeff" + HEADER,
        '1,TRANSFER,2.5E+05,C1,0,0,C2,0,0,1,"a, ""b"""',
        "25.0,CASH_OUT, 12.50 ,C1,+12.,.5,NA,NaN,<NA>,0, padded ",
        '2,TRANSFER,"1,250.00",C1,x,0,C2',
        "2,TRANSFER,inf,C1",
        "2,TRANSFER,1e999,C1",
        "2,TRANSFER,12d,C1",
        "2.5,TRANSFER,1,C1",
        "2,TRANSFER,1,C1,0,0,C2,0,0,3000000000",
        "2,TRANSFER,x,C1,0,0,C2,0,0,0,,",
        '2,TRANSFER,1,"C1',
        '2,TRANS"FER,1,C1',
        '2,"TRANSFER"x,1,C1',
        HEADER,
        "",
        '"3","TRANSFER","250000","C1","-0","","null"',
        "3",
        "3",
    ],
    "B.csv": [
        ' AMOUNT ,"Step",Channel,type,amount,nameorig,oldbalanceorg',
        "250000,2,app,TRANSFER,x,C1,0",
        "y,z",
    ],
    "blank.csv": ["", " "],
    "header only.csv": [HEADER],
    "ｚ.csv": ["step,memo", "7,货款"],
    "😀/_.csv": ["memo,step", "\ufeffmarked,-8"],
}


def tables(seed=7):
    """Return the rows of all six input tables."""
    rng = random.Random(seed)
    log_rows = _generate_log(rng)
    return {
        "tx_log": log_rows + _build_pattern_transactions(),
        "tx_feed": _generate_feed(rng, log_rows),
        "tx_corrections": _generate_corrections(rng, log_rows),
        "tx_csv_lines": export_lines(EXPORTS),
        "case_requests": _generate_requests(rng, log_rows),
        "rule_settings": _build_parameter_sets(),
    }


def tables_with_extreme_values(seed=7):
    """Return ``tables`` plus rows whose steps, IDs and amounts are at the limits of their data types."""
    rng = random.Random(seed)
    rows_by_table = tables(seed)
    steps = [2**63 - 1, 2**63 - 30, -(2**63), 30 - 2**63, 50, 500]
    amounts = [1.7e308, 9e35, 9e29, 250_000.0, 5e-324]
    for i in range(120):
        sender, receiver = rng.sample([HUB_ACCOUNT, "C1", "absurd\0"], 2)
        row = tx(
            rng.choice(steps),
            sender,
            receiver,
            rng.choice(amounts),
            rng.choice([0.0, *amounts]),
        )
        row |= {
            "type": rng.choice(TYPES[8:10]),
            "newbalanceorig": -rng.choice(amounts),
            "isfraud": i % 2,
        }
        rows_by_table["tx_log"].append({**row, "tx_rowid": 2**63 - 1 - i})
        arrival_step = rng.choice([row["step"], row["step"], rng.choice(steps)])
        rows_by_table["tx_feed"].append(
            {**row, "tx_rowid": i - 2**63, "arrival_step": arrival_step}
        )
    return rows_by_table


def export_lines(exports):
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in exports.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_transaction(rng, first_step, last_step):
    def sample_account(hub_probability):
        if rng.random() < hub_probability:
            return HUB_ACCOUNT
        return (
            rng.choice(EDGE_CASE_NAMES)
            if rng.random() < 0.3
            else f"C{rng.randrange(25)}"
        )

    def sample_number(valid_values):
        return rng.choice(BAD_NUMBERS if rng.random() < 0.1 else valid_values)

    return tx(
        None if rng.random() < 0.05 else rng.randint(first_step, last_step),
        sample_account(0.45),
        sample_account(0.1),
        sample_number(AMOUNTS),
        sample_number([0.0, 0.0, 100.0, 200_000.0, 1e6, 1e7]),
        rng.choice(TYPES),
        newbalanceorig=sample_number([0.0, 10.0, 100_000.0, 1e6]),
        oldbalancedest=sample_number([0.0, 1e6]),
        newbalancedest=sample_number([0.0, 200_000.0]),
        isfraud=rng.choice([0, 0, 0, 0, 1, 2, None]),
        memo=rng.choice([None, "", 'a, "b"', "货款"]),
    )


def _generate_high_volume_day(rng, first_step):
    return [
        tx(
            first_step + rng.randrange(24),
            f"P{i}",
            f"M{i % 60}",
            rng.choice(AMOUNTS[-2:]),
            0.0,
            isfraud=1,
        )
        for i in range(215)
    ]


def _generate_log(rng):
    rows = [
        _generate_transaction(rng, -50, 95) for _ in range(1200)
    ] + _generate_high_volume_day(rng, 48)
    rows += [
        tx(1, f"twin{sender}", f"C{receiver}")
        for sender in range(4)
        for receiver in range(sender // 2, 5 + sender)
    ]
    rows += [tx(50, f"in outage{i}", amount=900_000.0, balance=0.0) for i in range(40)]
    for account in [f"odd habits{i % 5}" for i in range(40)]:
        rows.append(
            tx(
                rng.randint(-50, 95),
                account,
                "M",
                rng.choice(AMOUNTS[-4:-1]),
                rng.choice([0.0] * 9 + [5.0]),
            )
        )
    rows += rng.sample(rows, 30)
    row_ids = rng.sample(range(-100, 5000), len(rows) - 1) + [2**62]
    return [
        {**row, "tx_rowid": tx_rowid}
        for row, tx_rowid in zip(rows, row_ids, strict=True)
    ]


def _build_pattern_transactions():
    """Build a branching chain that crosses step 0, a same-hour cycle of equal transfers, and reactivated accounts."""
    rows = [
        tx(hop // 2 * 23 - 46, f"layer{hop}", f"layer{hop + 1}", 1000.0 - hop // 3 * 50)
        for hop in range(11)
    ]
    rows += [
        tx(0, "layer5", "fork", 900.0),
        tx(93, "layer11", "too late", 850.0),
        tx(70, "layer11", "more", 851.0),
    ]
    rows += [tx(7, f"ring{hop}", f"ring{(hop + 1) % 4}") for hop in range(4)]
    for days in (14, 15):
        rows += [
            tx(23, f"idle{days}", kind="DEBIT"),
            tx(days * 24, f"idle{days}", amount=200_000.0),
        ]
    rows += [
        tx(100, "\tｉｄｌｅ\N{NO-BREAK SPACE}", "idle15"),
        tx(900, "idle15", amount=199_999.99),
    ]
    return [{**row, "tx_rowid": 30_000 + i} for i, row in enumerate(rows)]


def _generate_feed(rng, log_rows):
    new_rows = [_generate_transaction(rng, 60, 130) for _ in range(700)] + [
        _generate_transaction(rng, -30, 10) for _ in range(150)
    ]
    new_rows += _generate_high_volume_day(rng, 96)
    for mule in [f"mule{i % 6}" for i in range(90)]:
        new_rows.append(tx(rng.randint(60, 130), "C1", mule, rng.choice(AMOUNTS[-2:])))
        new_rows.append(
            tx(
                rng.randint(60, 130),
                mule,
                "agent",
                rng.choice(AMOUNTS[-4:]),
                kind="CASH_OUT",
            )
        )
    rows = [
        {**row, "tx_rowid": 10_000 + i} for i, row in enumerate(new_rows)
    ] + rng.sample(log_rows, 20)
    rows = [
        {
            **row,
            "arrival_step": (row["step"] or 0)
            + rng.choice([0, 0, 0, 1, 5, 24, 25, 70, -1]),
        }
        for row in rows
    ]
    rows += rng.choices(rows, k=80)
    return rng.sample(rows, len(rows))


def _generate_corrections(rng, log_rows):
    target_ids = [row["tx_rowid"] for row in rng.sample(log_rows, 120)] + [
        None,
        20_000,
        20_001,
        20_002,
    ]
    change_kinds = ["upsert"] * 6 + ["delete"] * 3 + ["DELETE", None]
    rows = []
    for change_id in range(300):
        change_kind = rng.choice(change_kinds)
        payload = {} if change_kind == "delete" else _generate_transaction(rng, -30, 95)
        rows.append(
            {
                **payload,
                "change_id": change_id,
                "tx_rowid": rng.choice(target_ids),
                "change_kind": change_kind,
            }
        )
    rows += rng.choices(rows, k=30)
    return rng.sample(rows, len(rows))


def _generate_requests(rng, log_rows):
    cases = [
        (row["nameorig"], str(int((row["step"] or 0) / 24) * 24))
        for row in rng.choices(log_rows, k=150)
    ]
    cases += [
        (HUB_ACCOUNT, day)
        for day in ["+024", "-0", "25", "24.0", "２４", "1" * 19, "", None]
    ]
    padding = ["", "", " ", "\t", "\r\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
    return [
        {
            "request_id": request_id,
            "requested_at": rng.choice(
                [None, datetime(2025, 3, rng.randint(1, 3), tzinfo=UTC)]
            ),
            "investigator": rng.choice([None, "desk-a", "desk-b"]),
            "subject_text": subject
            and rng.choice(padding) + subject + rng.choice(padding),
            "day_text": day and rng.choice(padding) + day + rng.choice(padding),
        }
        for request_id, (subject, day) in enumerate(cases)
    ]


def _build_parameter_sets():
    parameter_sets = [
        {},
        {
            "outgoing_types": ["DEBIT", None, "TRANSFER", "DEBIT"],
            "velocity_window": 5,
            "velocity_min_tx": 2,
        },
        {"outgoing_types": []},
        {
            "drain_ratio": math.nan,
            "min_large_amount": math.inf,
            "top_k": 3,
            "velocity_min_tx": 1,
        },
        {
            "drain_ratio": 0.1,
            "min_large_amount": -1.0,
            "day_steps": 7,
            "top_k": 2**31 - 1,
        },
        {"day_steps": 0, "velocity_window": 0},
        {"drain_ratio": -0.5, "velocity_min_tx": -1},
    ]
    return [
        {"setting_id": setting_id, **parameters}
        for setting_id, parameters in enumerate(parameter_sets)
    ]
