"""Generate a small test dataset with a high proportion of edge cases.

All data is synthetic, including the misspelled labels and malformed JSON. Values are drawn from small pools, so
ties, duplicates and exact boundary values are frequent.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from tests.models.values import LOCAL_UTC_OFFSET, group_by_key, midnight
from tests.support import WorkbookBuilder, Tables, add_rows, payload, read_config_rows

DAYS = [
    date(2026, 3, 28),
    date(2026, 3, 29),
    date(2026, 3, 31),
    date(2026, 4, 1),
    date(2026, 4, 4),
    date(2026, 4, 5),
]
SITES = (1, 1, 2, 3)
EMPTY_CELLS = [
    None,
    None,
    " ",
    {"kind": "text"},
    {"kind": "number"},
    {"kind": "datetime"},
]
NUMBERS = [
    0.1,
    0.2,
    -0.3,
    0,
    -0.0,
    1.0005,
    1.0015,
    2.00005,
    2.5,
    54.4,
    1.001,
    1.002,
    0.30000000000000004,
    1200,
    1e7,
]
EDGE_CASE_NUMBERS = [
    "54.4000",
    " 7\xa0",
    "+.5",
    "5.",
    "1e2",
    "1e999",
    "1,200",
    "5%",
    "1,2 %%",
    "NaN",
    "inf",
    "12F",
    "1d",
    "1..2",
    "NA",
    "*",
    "\N{ARABIC-INDIC DIGIT THREE}",
    True,
    {"kind": "error", "txt": "#DIV/0!"},
    DAYS[0],
    1e-7,
    1e20,
]
BAD_DATES = [
    "31-02-2026",
    "1-1-0000",
    "2026-13-01",
    "2026-3-29",
    "29-03-2026 24:00",
    "29-03-2026 7:05:60",
    "x",
    46110,
]
CLOCK_VALUES = [
    1.4,
    1.045,
    1.995,
    9.75,
    24.3,
    7,
    0,
    0.1,
    -1.5,
    0.96875,
    0.9999999,
    23.45,
    "1.4",
    "9.456",
    "0.10",
    "7.",
    "9.30..",
    "9.30.x",
    "9:5",
    "9:05:7",
    "23:59:60",
    "007",
    "9;30",
    "25:70",
    "13.20 to 23.20",
    "at 123:45",
    "1.2.3",
    time(23, 5, 9),
    datetime(2026, 3, 29, 8, 30),
    "29.03.2026 9:15",
    "31.02.2026 10:15",
    "late",
]
SHIFTS = [
    "A",
    "A",
    "A",
    "b",
    "C",
    "c-2",
    " A - 2",
    "B/1",
    "a_1",
    "C\xa01",
    "A--2",
    "A-3",
    "AVG",
    "G",
    1,
]
SIEVE_HEADERS = [
    "+10 mm",
    "% (+010MM)",
    "PLUS_10",
    "Below 05",
    "\N{MINUS SIGN}6",
    "<10mm",
    "+100 MESH",
    "+7MM -5MM",
    "10-40 MM",
    "-10+5 mm",
    "+50mmx",
    "+ 50",
    "MEAN SIZE",
]
HOPPER_CODES = [
    "ore_1",
    "ore_1",
    " ORE_1\xa0",
    "online",
    "pci_1",
    "pci",
    "coke_1",
    "sinter_2",
    "scrap_1",
    "",
    None,
]
METADATA = [
    None,
    "",
    "{}",
    " { } ",
    '{"attempt": "1", "attempt": "2"}',
    '{"run_date": "2026-04-01", "a": ""}',
    '{"attempt": 3}',
    '{"error": null}',
    '{"a": {"b": "c"}}',
    '[{"a": "b"}]',
    "{'a': 'b'}",
    '{"a": "b"} x',
    '{"a": "b",}',
    '{"note": "cut',
    '{"error": "%s"}' % ('\\u00e9\\n\\"\N{GRINNING FACE}' * 3000),
]
FIELDS = {
    "charge_data": [
        "charge_no",
        "sinter_3_mt",
        "ore_1_mt",
        "pellet_1_mt",
        "coke_1_mt",
        "nut_coke_1_mt",
        "ore_mt",
        "coke_mt",
    ],
    "dpr_data": [
        "sinter_3_mt",
        "ore_1_mt",
        "coke_1_mt",
        "nut_coke_2_mt",
        "pci_mt",
        "total_hot_metal_mt",
    ],
    "hot_metal_slag_analysis": ["chem_pct_si", "chem_pct_c"],
    "fuel_chemistry": ["ash", "ASH", "site_id", "a.b `c`"],
    "ore_chemistry": ["fe_t", "p"],
    "sinter_chemistry": ["fe_t"],
    "raw_material_stock": ["stock_mt"],
    "raw_material_strength_analysis": ["property_1", "property_2"],
}


class MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.specs = group_by_key(
            read_config_rows("sheet_specs"), lambda spec: spec["source_name"]
        )
        self.rules = group_by_key(
            sorted(read_config_rows("field_rules"), key=lambda r: r["rule_id"]),
            lambda r: r["spec_id"],
        )

    def chance(self, probability):
        return self.random.random() < probability

    def mostly(self, common_values, rare_values, rare_probability=0.15):
        return self.pick(
            rare_values if self.chance(rare_probability) else common_values
        )

    def number(self):
        return self.mostly(NUMBERS, EDGE_CASE_NUMBERS + EMPTY_CELLS * 3, 0.3)

    def date(self, day=None, month_first=False):
        day = day or self.pick(DAYS)
        first, second = (day.month, day.day) if month_first else (day.day, day.month)
        variants = [
            day,
            day,
            f"{first}-{second}-2026",
            f" {first:02}-{second:02}-2026\n",
            f"{first}.{second}.26",
            f"{second}/{first}/2026",
            f"{day} 7:05",
        ]
        return self.mostly(variants, BAD_DATES + EMPTY_CELLS)

    def respell(self, label):
        return self.mostly(
            [label], [label.lower(), f" {label}\t", label.replace(" ", "\xa0 ")], 0.4
        )

    def misspell(self, label):
        index = self.random.randrange(len(label))
        return (
            label[:index]
            + self.pick(["", "x", "x" + label[index]])
            + label[index + 1 :]
        )

    def instant(self):
        return (
            midnight(self.pick(DAYS))
            + timedelta(hours=self.pick([0, 0, 3, 7, 8, 11, 23]))
            - LOCAL_UTC_OFFSET
        )

    def value(self, field):
        pools = {
            "shift": SHIFTS,
            "status": ["ONLINE", "inhouse", "OFFLINE/online", "ON LINE", "yard"],
            "plant": ["BF-02", "bf 2", "BF2", "BF-20", "BF1", 2],
            "clock": CLOCK_VALUES,
            "event_time": CLOCK_VALUES,
            "cast_no": ["K1", "k1", " K2 ", 3, 3.5, 1e7, "NaN", "none", *range(4, 20)],
            "lab_sample_id": ["L1", "nat", 7],
            "remarks": ["stop", " - ", "", *["fine"] * 9],
        }
        if field in pools:
            return self.mostly(pools[field], EMPTY_CELLS, 0.05)
        return self.date() if field == "date" else self.number()

    def table(self, spec):
        """Generate a header and data rows from the spec's field rules, with some columns missing or duplicated."""
        rules = self.rules[spec["spec_id"]]
        feed = spec["feed"]
        unpositioned_cols = [
            (rule["field_name"], rule["label_text"].replace("*", " coke"))
            for rule in rules
            if not rule["col_no"]
        ]
        unpositioned_cols = [
            item
            for item in unpositioned_cols
            if self.chance(0.15 if item[0] == "event_time" else 0.96)
        ]
        unpositioned_cols += [
            ("size", header)
            for header in self.random.sample(SIEVE_HEADERS, 11 * (feed == "fines"))
        ]
        if unpositioned_cols:
            unpositioned_cols += [
                ("remarks", "Remarks"),
                self.pick(unpositioned_cols),
                ("unnamed", ""),
            ]
            unpositioned_cols[3:] = self.random.sample(
                unpositioned_cols[3:], len(unpositioned_cols) - 3
            )
        columns = dict(enumerate(unpositioned_cols, start=spec["first_col"]))
        columns |= {
            r["col_no"] + self.chance(0.04): (r["field_name"], r["label_text"])
            for r in rules
            if r["col_no"]
        }
        col_numbers = range(1, max(columns) + 1)

        def make_row():
            return [
                self.value(columns[col][0]) if col in columns else None
                for col in col_numbers
            ]

        leading_rows = [
            []
            for _ in range(
                spec["header_row"] - 1 if feed != "ash" else self.pick([0, 3, 14, 15])
            )
        ]
        header = [
            self.respell(columns[col][1]) if col in columns else None
            for col in col_numbers
        ]
        limit_rows = [[self.pick(["< 0.045", None, " "]) for _ in col_numbers]] * (
            feed == "hot_metal"
        )
        blank_rows = [[" "]] * self.pick([0, 49, 50])
        return [
            *leading_rows,
            header,
            *limit_rows,
            *(make_row() for _ in range(self.pick([0, 9, 14, 20]))),
            *blank_rows,
            make_row(),
            make_row(),
        ]

    def production(self, spec):
        labels = [rule["label_text"] for rule in self.rules[spec["spec_id"]]][::4] + [
            "Coke Belt Coke",
            "Total",
            "???",
        ]
        dates = [None] * 6 + [self.date(month_first=True) for _ in range(7)]
        row_labels = [
            self.mostly([self.respell(label)], [self.misspell(label)], 0.3)
            for label in self.random.choices(labels, k=12)
        ]
        return [
            [],
            [],
            [],
            [],
            dates,
            *(
                [None, label, *[None] * 4, "MT", *(self.number() for _ in range(6))]
                for label in row_labels
            ),
        ]

    def yard(self, spec):
        labels = [
            rule["label_text"]
            for rule in self.rules[spec["spec_id"]]
            if rule["label_text"]
        ][7:]
        labels += [
            "Run of mine, HALVESSA",
            "Halvessa run of the mine",
            "Coke (bought)",
            "Bought nut coke",
            "Sub Total",
        ]
        rows = [
            [
                self.mostly(
                    [self.respell(label)],
                    [
                        self.misspell(self.misspell(label)),
                        self.misspell(label),
                        5,
                        None,
                    ],
                ),
                1,
                self.number(),
            ]
            for label in self.random.choices(labels, k=12)
        ]
        rows.insert(self.pick([0, 8, 12, 12]), [None, "Sinter  PLANT"])
        title_rows = [
            ["Stock", self.pick([datetime(1970, 1, 1), "x"]), self.date()],
            [self.date()],
        ][: self.pick([0, 2, 2])]
        header = [
            self.respell("Particulars"),
            "Book",
            self.mostly([self.respell("Physical Stock")], ["Stock"]),
            "physical stock",
        ]
        return [*title_rows, *[[]] * self.pick([0, 0, 17, 18]), header, *rows]

    def sinter_stock(self):
        day_row = [
            self.pick(["DATE", "Day"]),
            *self.random.choices([1, 4, 5, "28", 29, 31, 1.5, 0, 1e20], k=6),
        ]
        stock_row = [
            self.mostly([" Stock QTY"], ["stock  qty"]),
            *(self.number() for _ in range(6)),
        ]
        return [
            *[[]] * self.pick([2, 4]),
            day_row,
            *[[]] * self.mostly([1], [74, 75]),
            stock_row,
            ["STOCK QTY", 9, 9],
        ]

    def charge(self, day):
        labels = [
            "datetime",
            "Charge No",
            "HOPPER_1_SP",
            "Hopper 01  ACT",
            "HOPPER_1_ACT",
            "HOPPER_20_ACT",
            "HOPPER_0_ACT",
        ]
        labels += [f"HOPPER_{hopper}_ACT" for hopper in (2, 3, 10, 19)]
        timestamps = [
            midnight(day) + timedelta(hours=hours)
            for hours in (-1, 0, 3, 7, 7.5, 11, 23, 24)
        ]
        timestamps += [f"{day.month}/{day.day}/26 8:00", "soon"]
        rows = [
            [
                self.pick(timestamps),
                self.pick([1, 2.5, 0, "7"]),
                *(self.number() for _ in labels[2:]),
            ]
            for _ in range(9)
        ]
        return [["Hopper weights"], *[[]] * self.mostly([0], [48, 49]), labels, *rows]

    def sheets(self, source, day):
        specs = self.specs[source]
        if len(specs) > 5:
            specs = [
                s
                for s in specs
                if s["material_code"] in ("coke_1", "ore_9", "sinter_3", "dust_1")
                or self.chance(0.05)
            ]
        for spec in specs:
            if spec["pick"] == "name":
                yield from (
                    (self.respell(spec["sheet_name"]), self.table(spec))
                    for _ in range(self.mostly([1], [0, 2], 0.3))
                )
            elif spec["pick"] == "glob":
                yield (
                    self.pick(
                        [
                            "Nut Coke Prod.",
                            "Coke (Production)",
                            "NUT-COKE",
                            "P.C.I.",
                            "pci nut coke",
                        ]
                    ),
                    self.table(spec),
                )
            elif spec["pick"] == "hint":
                yield from (
                    (name, self.charge(day))
                    for name in self.random.sample(["Cover", "Log", "fresh"], 2)
                )
            elif spec["pick"] == "day":
                names = [f"{day:%d.%m}" for day in DAYS] + ["29.02", "1.4", "01.04\n"]
                yield from (
                    (name, self.yard(spec)) for name in self.random.sample(names, 3)
                )
            else:
                build_sheet = {
                    "production": self.production,
                    "sinter_stock": lambda _: self.sinter_stock(),
                }.get(source, self.table)
                names = [
                    "Mar'26",
                    "MARCH-2026",
                    "Apr 26",
                    "april2026",
                    "Apr 26 (2)",
                    "Summary",
                ]
                yield from (
                    (name, build_sheet(spec))
                    for name in self.random.sample(names, self.pick([1, 3]))
                )

    def file(self, source, day):
        spec = self.specs[source][0]
        tag = spec["file_tag"]
        suffixes = {
            "charge": [
                f"_{day.day}_{day.month}_2026",
                f"-{day.day}-{day.month}-2026",
                f"_0{day.day}_{day.month}_20261",
            ],
            "ash": [" 25-26", " 26-27", "_26_27 v2", " 26-270"],
        }.get(source, ["", " v2"])
        tag_variants = [
            tag.lower().replace(" ", "-"),
            tag.replace("&", "&amp;amp;"),
            tag.replace(" ", "&amp;nbsp;"),
            "~$" + tag,
        ]
        name = self.mostly([tag], tag_variants, 0.3) + self.pick(suffixes)
        name += self.mostly([".xlsx"], [".XLSB", ".xlsx.part"])
        return dict(
            folder=spec["folder"],
            file_name=name,
            file_path=f"{spec['folder']}/{name}",
            mtime=self.pick([None, 0, 1_775_000_000]),
            size_bytes=self.mostly([10], [None, 20]),
        )

    def watched_files(self):
        """Return a ``WorkbookBuilder`` and folder listings. Only some of the listed files have a workbook."""
        builder, listings = WorkbookBuilder(), {}
        for site in SITES:
            files = {}
            for base_ts in sorted({self.instant() for _ in range(4)}):
                day = (base_ts + LOCAL_UTC_OFFSET).date()
                for source in (source for source in self.specs if self.chance(0.7)):
                    files[source] = [
                        self.file(source, day) for _ in range(self.pick([0, 1, 1, 2]))
                    ]
                    for file in files[source][:1] * self.pick([0, 1, 1, 2]):
                        builder.add(
                            source,
                            dict(self.sheets(source, day)) if self.chance(0.95) else {},
                            site_id=site,
                            fetched_at=base_ts
                            + timedelta(self.mostly([0], [1, 3]), self.pick([0, 10])),
                            report_date=self.mostly([day], [None], 0.05),
                            **file,
                        )
                for seconds in self.random.sample([0, 5, 9.999999, 10, 15, 20, 60], 4):
                    poll_ts = base_ts + timedelta(seconds=seconds)
                    for file in (
                        file
                        for source_files in files.values()
                        for file in source_files
                        if self.chance(0.95)
                    ):
                        listings[site, poll_ts, file["file_path"]] = dict(
                            file,
                            site_id=site,
                            poll_ts=poll_ts,
                            is_dir=self.chance(0.02),
                        )
        return builder, self.with_copies(list(listings.values()))

    def with_copies(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def keyed_row(self):
        table = self.pick([*FIELDS, "charge_data", "charge_data"])
        keys = (
            ["K1", "k1", *"23456789"]
            if "hot" in table
            else ["ore_1", "sinter_3", "coke_1", "ore_9"]
        )
        amounts = [None, 0.0, 0.1, 0.2, -0.3, 0.95, 1.0, 1.05, 54.4]
        return dict(
            site_id=self.pick(SITES),
            table_name=table,
            row_key=self.mostly(
                [""] if table.endswith("_data") else keys,
                [" ORE_1", "ore 1", "ore_10", 'a,"b"\n\\c'],
            ),
            payload=payload(
                **{
                    field: self.pick(amounts)
                    for field in FIELDS[table]
                    if self.chance(0.8)
                }
            ),
        )

    def stored_rows(self):
        for row_id in range(700):
            row = dict(
                self.keyed_row(),
                row_id=row_id,
                target_name="cloud",
                date_time=self.instant(),
            )
            if self.chance(0.9):
                yield row
            if self.chance(0.7) and "strength" not in row["table_name"]:
                fields = [
                    dict(entry, amount=self.mostly([entry["amount"]], [None, 2.0]))
                    for entry in row["payload"]
                ]
                yield dict(
                    row,
                    row_id=-1 - row_id,
                    target_name="edge",
                    payload=[f for f in fields if f["field_name"] != "p"],
                )

    def staged_rows(self):
        for stage_id in range(600):
            local_ts = (
                self.instant()
                + LOCAL_UTC_OFFSET
                + timedelta(microseconds=self.chance(0.05))
            )
            row = dict(
                self.keyed_row(),
                stage_id=stage_id,
                batch_no=self.random.randrange(4),
                is_delete=self.chance(0.15),
            )
            invalid_fields = self.mostly(
                [{}], [{"local_ts": None}, {"row_key": None}, {"table_name": "trial"}]
            )
            yield row | {"local_ts": local_ts} | invalid_fields

    def batch_events(self):
        for event_id in range(300):
            yield dict(
                event_id=event_id,
                import_batch_id=f"load-{self.random.randrange(30)}",
                site_id=self.pick(SITES),
                target_name=self.pick(["edge", "cloud"]),
                event_ts=self.instant(),
                feed=self.pick(["charge", None]),
                status=self.pick(
                    ["running", "succeeded", "succeeded", "failed", "partial"]
                ),
                file_path="/a.xlsx",
                file_sha256=self.pick(["aa", "bb", None]),
                row_count=self.pick([None, 0, 5]),
                error_count=self.pick([None, 0, 2]),
                meta_json=self.pick(METADATA),
            )

    def check_runs(self):
        for run_id in range(500):
            delay = timedelta(
                hours=self.pick([0, 0, 1, 2, 2, 3, 4, 13]),
                minutes=self.pick([0, 5, 59]),
            )
            yield dict(
                run_id=run_id,
                site_id=self.pick([*SITES, 4]),
                checked_at=self.instant() + delay,
                is_manual=self.chance(0.1),
                mail_ok=self.chance(0.4),
                edge_error=self.mostly([None], ["refused", ""], 0.05),
                cloud_error=self.mostly([None], ["timeout"], 0.05),
            )

    def check_arrivals(self, runs):
        delivered_runs = [
            run for run in runs for _ in range(self.mostly([1], [0, 2, 3], 0.3))
        ]
        for arrival_id, run in enumerate(delivered_runs):
            delay = timedelta(
                seconds=self.mostly(
                    [0, 0.000001, 600], [4_200, 30_000, 400_000, -3_600], 0.4
                )
            )
            received_at = self.mostly([run["checked_at"] + delay], [self.instant()])
            yield dict(
                arrival_id=arrival_id, run_id=run["run_id"], received_at=received_at
            )

    def hopper_history(self):
        for snapshot_id in range(24):
            codes = {f"hopper_{n:02}": self.pick(HOPPER_CODES) for n in range(1, 20)}
            yield dict(
                codes,
                snapshot_id=snapshot_id,
                site_id=self.mostly([1, 1, 2], [3]),
                date_time=self.instant(),
            )


def write_messy_tables(data_dir: Path, seed: int = 1) -> str:
    generator = MessyDataGenerator(seed)
    builder, listings = generator.watched_files()
    builder.write(
        data_dir,
        folder_listings=listings,
        hopper_history=generator.hopper_history(),
        stored_rows=generator.stored_rows(),
        staged_rows=generator.with_copies(list(generator.staged_rows())),
        batch_events=generator.with_copies(list(generator.batch_events())),
        check_runs=generator.check_runs(),
    )
    add_rows(
        data_dir,
        "check_arrivals",
        generator.check_arrivals(map(vars, Tables(data_dir).check_runs)),
    )
    return str(data_dir)
