"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta

from tests.support import (
    DAY,
    HEADER,
    NAN,
    START,
    nth_day,
    make_delivery,
    make_trace_line,
    to_numbered_lines,
    make_reading,
    readings,
    sample,
    make_cluster_spec,
)

NO_BREAK_SPACE, LINE_SEPARATOR, WIDE_SPACE, NEXT_LINE = map(
    chr, (0xA0, 0x2028, 0x3000, 0x85)
)
EPOCH = 1376314846

EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "-",
        ".",
        "e5",
        "1e",
        "1.2.3",
        "1 2",
        "--1",
        "12,5",
        "1_000",
        "1d",
        "1f",
        "0x1p3",
        "١٢",
    ),
    *(
        "NaN",
        "nan",
        "-NAN",
        "inf",
        "-inf",
        "+Infinity",
        "1e999",
        "-1e999",
        "9" * 400,
        "1e-999",
    ),
    *(
        ".5",
        "5.",
        "+5",
        "-0.0",
        "1E+3",
        "1e-3",
        "007",
        f"{NO_BREAK_SPACE}4{WIDE_SPACE}",
        f"4{LINE_SEPARATOR}",
        "4 ",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "999999999.9",
        "1e9",
        "2e9",
        "2000000001",
        "999999999999",
        "1e12",
        "1e18",
        "-1376314846",
        "12345",
    ),
    *(
        "1376314846.1234567",
        "1376314846123.4565",
        "253402300799999",
        "253402300800000",
        "2013-08-12 13:40",
    ),
    "1362882600",
]


def _make_traces():
    hourly_lines = [
        make_trace_line(EPOCH + hour * 3600, read=hour % 5, write=hour * 37 % 101)
        for hour in range(60)
    ]
    edge_case_lines = [
        *(
            "",
            " \t",
            NEXT_LINE,
            '""',
            '"',
            '" "',
            ";",
            ";" * 10,
            "log text " * 2000,
            make_trace_line(separator=","),
        ),
        *(
            make_trace_line() + ";",
            make_trace_line().rpartition(";")[0],
            f'"{make_trace_line()}"',
            f'""{make_trace_line()}""',
            f'"{make_trace_line()}',
            HEADER,
        ),
        *(
            f' {WIDE_SPACE}"{make_trace_line()}"\t',
            f'" {make_trace_line()} "',
            make_trace_line(separator=" ; "),
            make_trace_line(separator=f";{NO_BREAK_SPACE}"),
        ),
    ]
    tables = make_delivery(
        {
            "fastStorage/2013-8/1.csv": [HEADER, *hourly_lines, hourly_lines[3]],
            "fastStorage/2013-8/10.csv": [
                make_trace_line(write=value) for value in EDGE_CASE_NUMBERS
            ],
            "fastStorage/2013-8/2.csv": [
                make_trace_line(value)
                for value in EDGE_CASE_TIMESTAMPS + EDGE_CASE_NUMBERS
            ],
            "fastStorage/2013-08/odd lines.csv": edge_case_lines,
            "fastStorage/2013-08/odd.lines.csv": [
                "",
                "  ",
                HEADER,
                make_trace_line(EPOCH * 1000),
            ],
            "Rnd/2013-10/vm.alpha.csv": [
                f'"{HEADER}"',
                '""',
                f'"{make_trace_line(EPOCH * 1000)}"',
            ],
            "Rnd/2013-10/header only.csv": [HEADER],
            "Rnd/2013-10/empty.csv": [],
            "Rnd/2013-10/quotes.csv": ['""'],
            "x/Rnd/fastStorage/12013-1/2013-123/2013-9/2013-8/_(+)_/a+b%20ü.csv": [
                make_trace_line(EPOCH - 10**8)
            ],
            "rnd/2013-8.csv": ["timestamp;a", make_trace_line()],
            ".csv": [make_trace_line()],
            "fastStorage/2013-8/3.CSV": [make_trace_line()],
            "fastStorage/2013-8/3.csv.bak": [make_trace_line()],
        }
    )
    tables["trace_files"].append(("Rnd/2013-8/gaps.csv", START))
    tables["trace_lines"] += [
        ("Rnd/2013-8/gaps.csv", 5, HEADER),
        ("Rnd/2013-8/gaps.csv", 10**12, make_trace_line()),
        ("Rnd/2013-8/unlisted.csv", 1, make_trace_line()),
    ]
    return tables


def _make_samples(rng):
    def random_measure(limit):
        return (
            rng.choice([None, NAN, 0.0, -1.0])
            if rng.random() < 0.12
            else rng.randrange(limit) / 4
        )

    def make_noisy_samples(vm_id, count, **overrides):
        for _ in range(count):
            sample_time = START + timedelta(hours=rng.randrange(0, 45 * 24, 6))
            yield sample(
                vm_id,
                sample_time,
                received_at=sample_time + rng.choice([0, 0, 0, 1, 9]) * DAY,
                memory_capacity_kb=random_measure(400),
                memory_usage_kb=random_measure(400),
                disk_read_kbps=random_measure(40),
                disk_write_kbps=random_measure(4_000_000),
                network_rx_kbps=random_measure(40),
                **overrides,
            )

    rows = [
        *make_noisy_samples("template", 500),
        *make_noisy_samples("two types", 40),
        *make_noisy_samples("two types", 40, trace_type="Rnd"),
    ]
    for vm_id in (
        "vm",
        "VM",
        "vm ",
        "",
        "ünï",
        "conflicting",
        "null cluster",
        "no cluster",
        "untyped",
        "unlisted",
    ):
        rows += make_noisy_samples(vm_id, 40)
    for i in range(7):
        rows += make_noisy_samples(f"rnd {i}", 60, trace_type="Rnd")
    for trace_type in ("rnd", "Unknown", ""):
        rows += make_noisy_samples(f"type {trace_type}", 5, trace_type=trace_type)
    rows += [
        sample("constant", START + i * DAY, disk_write_kbps=0.1) for i in range(41)
    ]
    rows += [
        sample("idle", START + i * DAY, disk_read_kbps=0.0, disk_write_kbps=0.0)
        for i in range(35)
    ]
    rows += [sample("silent", START + i * DAY, disk_write_kbps=None) for i in range(3)]
    rows += [
        sample("burst", disk_write_kbps=float(i in (70, 71, 73) and i))
        for i in range(101)
    ]
    rows += [
        sample("single", datetime(2013, 3, 10, 2, 30)),
        sample("negative", disk_read_kbps=-1.0),
    ]
    return rows + rng.sample(rows, 30) + [rows[0]] * 40


def _placements():
    fast_storage_placements = {
        "template": "big",
        "vm": "big",
        "VM": "big",
        "vm ": "big",
        "": "big",
        "ünï": "big",
        "two types": "big",
        "burst": "zero usable",
        "constant": "no spec",
        "idle": "zeros",
        "silent": "silent",
        "single": "null spec",
        "conflicting": "big",
        "null cluster": None,
        "no cluster": "",
        "retired": "bad label",
        "fastStorage_2013-8_1": "big",
        "fastStorage_2013-8_10": "no spec",
    }
    rows = [
        (vm_id, "fastStorage", cluster)
        for vm_id, cluster in fast_storage_placements.items()
    ]
    rows += [(f"rnd {i}", "Rnd", f"wandering {i % 3}") for i in range(7)]
    return rows + [
        rows[0],
        ("conflicting", "fastStorage", None),
        ("untyped", None, "big"),
        ("negative", "Rnd", "big"),
    ]


def _specs(rng):
    rows = [
        make_cluster_spec(
            "big",
            datacenter='Site "A", Zürich',
            business_unit=" padded ",
            starting_fraction=0.82,
        ),
        make_cluster_spec("zero usable", usable_ratio=0.0, starting_fraction=0.6),
        make_cluster_spec(
            "zeros", datacenter="", raw_capacity_tb=2500.0, starting_fraction=0.72
        ),
        make_cluster_spec(
            "silent", datacenter=None, usable_ratio=1.0, starting_fraction=0.88
        ),
        {
            "cluster_name": "null spec",
            "raw_capacity_tb": NAN,
            "inventory_type": "Simulated",
        },
        make_cluster_spec(
            "bad label", inventory_type="simulated", metadata_overhead_pct=None
        ),
        make_cluster_spec("", starting_fraction=NAN),
        make_cluster_spec("line", usable_ratio=-0.5, storage_platform=None),
    ]
    for i in range(22):
        datacenter = rng.choice(["North", "north", "South"])
        fraction = rng.randrange(30, 95) / 100
        rows.append(
            make_cluster_spec(
                f"wandering {i}",
                datacenter=datacenter,
                starting_fraction=fraction,
                reserved_capacity_pct=4.0,
            )
        )
    return rows


def _make_readings(rng):
    rows = [
        *readings("big", [80 + i / 4 for i in range(45)], growth=0.25),
        *readings("line", [10 + 0.1 * i for i in range(95)], growth=0.125),
        *readings("flat", [0.1] * 30),
        *readings("zeros", [0.0] * 39 + [-0.0]),
        *readings("draining", [max(0.0, 70.0 - 2 * i) for i in range(40)], growth=-2.0),
        *readings("zero usable", [5.0, 6.0], usable=0.0),
        *readings("negative usable", [-90.0, -95.0], usable=-100.0),
        *readings("no usable", [5.0 + i for i in range(31)], usable=None, growth=None),
        *readings("lone", [85.0]),
        *readings("short", [90.0 - i for i in range(29)]),
        *readings("never known", [None, NAN]),
        *readings("", [80.0, 79.0, 85.0, 90.0, 10.0, 75.0]),
    ]
    for i in range(20):
        baseline = rng.randrange(40, 95)
        for day_offset in rng.sample(range(70), rng.choice([5, 33, 64])):
            used = (
                rng.choice([None, NAN, -1.0])
                if rng.random() < 0.05
                else baseline + rng.randrange(-40, 40) / 8
            )
            usable = rng.choice([100.0] * 12 + [None, 0.0, 120.0])
            rows.append(
                make_reading(
                    f"wandering {i}",
                    day_offset,
                    used,
                    usable,
                    rng.choice([None, 0.25, 0.5, -0.125]),
                )
            )
    for original in rng.sample(
        [row for row in rows if row["cluster_name"].startswith("wandering")], 40
    ):
        used = rng.choice([None, 50.0, 99.0])
        reported_at = original["reported_at"] + rng.choice([-30, 1, 30]) * DAY
        correction = make_reading(
            original["cluster_name"],
            0,
            used,
            reading_date=original["reading_date"],
            reported_at=reported_at,
        )
        rows.append(correction)
    return rows + rng.sample(rows, 20)


def _make_plans(rng):
    rows = [
        ("unmeasured", nth_day(1), 5.0),
        ("lone", nth_day(0), 99.0),
        ("zero usable", nth_day(9), 1.0),
    ]
    for cluster in (
        "big",
        "line",
        "no usable",
        "negative usable",
        *(f"wandering {i}" for i in range(16)),
    ):
        start_day = rng.choice([30, 70])
        step_days = rng.choice([1, 1, 1, 7])
        baseline = rng.randrange(30, 85)
        for i in range(rng.choice([40, 180, 260])):
            planned = (
                rng.choice([None, NAN, -3.0])
                if rng.random() < 0.05
                else baseline + i / 16
            )
            rows.append((cluster, nth_day(start_day + step_days * i), planned))
    return rows


def _make_reports():
    standard_header = (
        "month,cluster_name,business_unit,usable_capacity_tb,used_capacity_tb"
    )
    months = [
        *("2011-04", "2011-04-01", "2011-04-15", "2011-04-30 23:59:59", "2012-02-29"),
        *("2011-02-29", "2011-13", "2011-00"),
        *(
            "2011-4",
            "2011-04-1",
            " 2011-04",
            "2011-04-01T00:00:00",
            "2011-04-01 24:00:00",
            "2011-04-01 00:60:00",
            "",
        ),
        *(
            "0000-01",
            "0001-01",
            "9999-12-31",
            "2011-04-00",
            f"2011-04{LINE_SEPARATOR}",
            '"2011-05"',
        ),
    ]
    rows = to_numbered_lines(
        {
            "usual.csv": [
                standard_header,
                "2011-04,a,Sales,10,5",
                "",
                "2011-04,a,Sales,10,5",
            ],
            "months.csv": [standard_header, *(f"{month},a,b,1,2" for month in months)],
            "numbers.csv": [
                standard_header,
                *(f'2011-04,a,b,"{value}",1' for value in EDGE_CASE_NUMBERS),
            ],
            "labels.csv": [
                standard_header,
                '2011-04,"a,""b""",容量 \\,1,2',
                '2011-04,"",""""',
                "2011-04",
                ",,,,",
                " ",
                '2011-04,",",',
            ],
            "shuffled.csv": [
                'UNNAMED: 0,"used_capacity_tb",month,,month,Unnamed: 5,Month',
                "0,x,2011-04,,2011-05,,,,",
            ],
            "long.csv": [standard_header, '2011-04,"' + 'a,""' * 5000 + '",b,1,2'],
            "header only.csv": [standard_header],
            "blank header.csv": ["", "2011-04,a"],
        }
    )
    return rows + [
        ("no header.csv", 2, standard_header),
        ("usual.csv", 10**12, "2011-06,z,Sales,1,x"),
    ]


def make_edge_case_tables():
    rng = random.Random(7)
    return {
        **_make_traces(),
        "vm_samples": _make_samples(rng),
        "vm_placements": _placements(),
        "cluster_specs": _specs(rng),
        "capacity_readings": _make_readings(rng),
        "demand_plans": _make_plans(rng),
        "report_lines": _make_reports(),
        "allowed_labels": [
            ("trace_type", "fastStorage"),
            ("trace_type", "Rnd"),
            ("datacenter", "North"),
            ("datacenter", "Sales"),
            ("inventory_type", "Simulated"),
        ],
        "saved_views": [
            ("everything", None, [], None, []),
            ("only null", [None], None, None, None),
            ("empty label", [""], None, None, None),
            (
                "twice",
                ["North", "North", None, "South"],
                ["Sales"],
                ["SAN"],
                ["Low", "Medium", "Low"],
            ),
            ("urgent", None, None, None, ["Critical", "High"]),
            ("mistyped", ["NORTH"], None, None, None),
        ],
    }
