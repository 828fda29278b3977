"""Edge-case test dataset. All rows are synthetic, and the malformed text is intentional."""

from __future__ import annotations

import random
from itertools import product

from kinelake.models.trees import LEAF, Node, TreeModel
from kinelake.operators.ordering import BLOCK_BITS
from kinelake.schemas import FEATURES, SAMPLES
from tests.builders import (
    arrival_time,
    as_body,
    as_request,
    body,
    to_node_rows,
    reading,
    readings,
    record,
    make_separable_records,
    make_upload,
)

BLOCK_MS = 2**BLOCK_BITS
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
MIDNIGHT_MS = 1_740_787_200_000
IMEI_OVER_32_BITS = 2**32 + 1

REJECTED_BODIES = [
    None,
    "",
    " \n",
    "null",
    "7",
    "ping=1",
    '{"x": 1}',
    '[{"x": 1}',
    '[{"x": 1},]',
    '[{"x": 1,}]',
    '[{"x": 1}, null]',
    '[{"x": 1}, 5]',
    '[{"x": 1}, ""]',
    '[[{"x": 1}]]',
    "[{'x': 1}]",
    "[{x: 1}]",
    '[{"x": NaN}]',
    '[{"note": NaN}]',
    '[{"x": -Infinity}]',
    '[{"x": 01}]',
    '[{"x": 1} /* late */]',
    '[{"x": true}]',
    '[{"x": "n/a"}]',
    '[{"x": ""}]',
    '[{"x": [1]}, {"x": 2}]',
    '[{"x": 2}, {"x": {"v": 1}}]',
    '[{"y": 4e38}]',
    '[{"z": -4e38}]',
    '[{"age": 2147483648}]',
    '[{"imei": 9223372036854775808}]',
    '[{"x": 1}]}',
]
ACCEPTED_BODIES = [
    "[]",
    " [ ] \r\n",
    "[{}]",
    '[{"X": 5, "Timestamp": 7, "x": null}]',
    '\t[{"z": 1e-2, "imei": -9223372036854775808, "age": 2147483647, "x": 3.4e38, "y": -0}]',
    '[{"note": "NaN ,] \\" \\u00e9 歩", "sensor": {"x": "high", "rates": [null]}, "x": 8.1}]',
    '[{"unreadable": "no", "whole": false, "readings": 3}]',
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    uploads = _make_uploads()
    body_endpoint_pairs = product(
        [*REJECTED_BODIES, *ACCEPTED_BODIES], ["/data", "/recognize", "/data "]
    )
    bodies = [
        *(as_body(row) for row in uploads),
        *(as_body(row, "/recognize", id_offset=100) for row in uploads),
        *(
            body(body_id, text, endpoint)
            for body_id, (text, endpoint) in enumerate(body_endpoint_pairs, 1000)
        ),
    ]
    return {
        "stored_samples": _samples(),
        "stored_features": _make_records(),
        "uploads": [*uploads, *_make_extreme_uploads()],
        "recognition_requests": [as_request(row) for row in uploads],
        "request_bodies": [
            *bodies,
            *bodies[::3],
            *map(as_body, _make_extreme_uploads()),
        ],
        "recording_files": _make_recordings(),
        "store_requests": _make_store_requests(),
        "model_nodes": to_node_rows(
            _make_random_model("forest", 10), _make_random_model("tree", 1)
        ),
    }


def _samples() -> list[dict]:
    return [
        # One session spanning several blocks, sampled at the largest gap that doesn't split it.
        *readings(range(BLOCK_MS - 20_000, 3 * BLOCK_MS + 9_000, 400)),
        # A rounded-up window that overlaps another label and the next session.
        *readings(
            [*range(0, 23_001, 200), *range(24_100, 32_000, 100), 60_000], imei=2
        ),
        reading(24_000, imei=2, activity=1),
        # Two alternating labels, so their windows share all samples, with one constant axis.
        *(
            reading(MIDNIGHT_MS + 90 * i, imei=3, activity=i % 2 * 7, y=-1.5)
            for i in range(-150, 150)
        ),
        # Sample threshold boundary: exactly 100 samples, and 101.
        *readings(range(0, 20_000, 200), imei=4),
        *readings(range(0, 20_001, 200), imei=IMEI_OVER_32_BITS, activity=2),
        # Pre-epoch timestamps, and 401 ms gaps on and around a block boundary.
        *readings([*range(-30_000, -200, 150), -100, 301, 702], imei=0, activity=-1),
        # Sessions that will merge once uploads fill the gaps.
        *readings(
            [*range(0, 13_000, 100), *range(14_000, 22_000, 100), 22_700], imei=5
        ),
        *readings(
            [LONG_MIN, LONG_MIN + 1, LONG_MAX - 1, LONG_MAX], imei=-6, x=3e38, y=1e38
        ),
    ]


def _make_records() -> list[dict]:
    return [
        *make_separable_records(60),
        record(-5000, imei=0, activity=-1),
        record(MIDNIGHT_MS, imei=IMEI_OVER_32_BITS, activity=7),
        record(0, imei=2, timestamp_stop=4000),
        record(5000, imei=2, activity=2),
        record(100_000, imei=8, activity=1),
    ]


def _make_uploads() -> list[dict]:
    long_series = readings(range(100_000, 400_000, 350), imei=8, activity=2)
    rows = [
        make_upload(1, None),
        make_upload(2, []),
        make_upload(3, [dict.fromkeys(SAMPLES.names)] * 3),
        make_upload(4, readings([0, 2500], imei=9)),
        make_upload(
            5, readings([3000, 0, 100, 10_000, 13_000, 100, 15_000], imei=9, x=9.5)
        ),
        make_upload(
            6,
            readings(
                [MIDNIGHT_MS - 4000, None, MIDNIGHT_MS + 2000, MIDNIGHT_MS + 9000],
                imei=None,
            ),
        ),
        # Retries: the highest ID arrived first, and the other two tie on arrival time.
        make_upload(7, long_series, minute=2000),
        make_upload(
            8,
            [{**sample, "activity": 1, "age": 31} for sample in long_series],
            minute=2000,
        ),
        make_upload(
            9, [{**sample, "z": 0.5} for sample in long_series[:400]], minute=0
        ),
        make_upload(
            10, [reading(50 * i, imei=10 + i % 2, activity=i % 3) for i in range(300)]
        ),
        make_upload(11, readings([12_900, 13_300, 13_700, 22_300], imei=5)),
        make_upload(12, readings([-150], imei=4)),
        make_upload(13, readings([-100, 500_000], imei=IMEI_OVER_32_BITS, activity=2)),
        make_upload(
            14,
            readings([2 * BLOCK_MS + 1], activity=1) + readings([3 * BLOCK_MS + 9_100]),
        ),
        make_upload(
            15, readings(range(-9000, 700_000, 5000), imei=12, activity=7), minute=3000
        ),
        make_upload(16, readings([1, 1, 2, 3, 3000], imei=13, x=-8.9, y=-10.0)),
    ]
    return [*rows, rows[0], *[rows[4]] * 9, rows[6]]


def _make_extreme_uploads() -> list[dict]:
    return [
        make_upload(50, readings([LONG_MAX, LONG_MIN, 0], imei=14, x=-3e38, y=-3.4e38)),
        make_upload(51, readings([LONG_MAX - 3000, LONG_MAX], imei=14)),
    ]


def _make_recordings() -> list[dict]:
    files = {
        (
            1,
            "axes",
        ): "x,y,z\r\n1,2,3\r\n\r\n-1.5e0,+.5,7.\r\n1,2\r\n1,2,NaN\r\n1,2,3\r\n1,2,3,4",
        (1, "signal"): "9,2.9\n1,2\n1,-4\n1,5\n4,1.9\n3,2\n2.5,9\n7,\n5,1e999\n",
        (
            1,
            "times",
        ): f"1201\n0\n400\n400\n800\n# stopped\n{LONG_MAX}\n{LONG_MAX + 1}\n1e3\n-401",
        (2, "axes"): '0.1,-2,0x1p3\n"1",2,3\n1f,2,3\nInfinity,1,1\n4,-5,6',
        (2, "times"): "\n".join(map(str, range(BLOCK_MS - 1000, BLOCK_MS + 900, 300))),
        (3, "axes"): "",
        (3, "signal"): "1,1\n2,2\n",
        (3, "times"): "\n\ntimestamp\n",
        (4, "sketch"): "1\n1,2,3\n",
    }
    return [
        {"recording_id": recording_id, "layout": layout, "csv_text": text}
        for (recording_id, layout), text in files.items()
    ]


def _make_store_requests() -> list[dict]:
    imeis = [None, 0, 2, 2, IMEI_OVER_32_BITS, 404]
    ranges = [
        (1, LONG_MIN, LONG_MAX),
        (1, 0, 2 * MIDNIGHT_MS),
        (1, BLOCK_MS, 40 * BLOCK_MS),
        (-6, LONG_MIN, LONG_MAX),
        (0, -301, 302),
        (2, 200, 400),
        (2, 400, 400),
        (2, 900, LONG_MIN),
        (2, 33_000, 59_000),
        (2, None, 900),
        (2, 0, None),
        (None, 0, 900),
        (404, 0, 900),
        *((3, MIDNIGHT_MS - 10 * i, MIDNIGHT_MS + 2000) for i in range(150)),
    ]
    requests = [
        *(
            {"kind": kind, "imei": imei, "activity": activity}
            for kind in ("get_samples", "get_features", "get_times", "delete")
            for imei in imeis
            for activity in (None, 0, 2)
        ),
        {"kind": "get_times", "imei": 1, "activity": 0},
        {"kind": "Delete", "imei": 1},
        *(
            {"kind": "get_range", "imei": imei, "from_ms": lo, "to_ms": hi}
            for imei, lo, hi in ranges
        ),
    ]
    rows = [
        {"ticket_id": i, "received_at": arrival_time(i), **row}
        for i, row in enumerate(requests)
    ]
    return [*rows, *rows[::2]]


def _make_random_model(name: str, n_trees: int) -> TreeModel:
    rng = random.Random(name)

    def build_subtree(node_no: int) -> dict[int, Node]:
        if node_no >= 16 or (node_no > 1 and rng.random() < 0.2):
            return {node_no: Node(LEAF, 0.0, rng.randrange(3))}
        threshold = rng.choice([0.0, 0.5, 1.0, 11.0, -1e-07])
        node = Node(rng.randrange(len(FEATURES)), threshold, rng.randrange(3))
        return {
            node_no: node,
            **build_subtree(2 * node_no),
            **build_subtree(2 * node_no + 1),
        }

    return TreeModel(name, {tree_no: build_subtree(1) for tree_no in range(n_trees)})
